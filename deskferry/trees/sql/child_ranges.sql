-- uses: sibling_offsets
SELECT id, parent_id, children_before + 1 AS first_place, children_through AS last_place
FROM sibling_offsets
WHERE children_through > children_before
