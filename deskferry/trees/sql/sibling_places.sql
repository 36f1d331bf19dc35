-- uses: sibling_offsets
SELECT id, parent_id, siblings_before, siblings_before + 1 AS siblings_through FROM sibling_offsets
