SELECT one.id, one.lft, one.rgt, other.id AS other_id, other.lft AS other_lft, other.rgt AS other_rgt
FROM live_projects one JOIN live_projects other ON one.lft <= other.rgt AND other.lft <= one.rgt
WHERE one.id < other.id AND one.lft < one.rgt AND other.lft < other.rgt
    AND NOT (one.lft < other.lft AND one.rgt > other.rgt) AND NOT (other.lft < one.lft AND other.rgt > one.rgt)
