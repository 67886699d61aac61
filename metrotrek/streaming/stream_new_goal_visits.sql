SELECT state_id, msa_id, region_id, edit_id, edited_at
FROM keyed_edits JOIN goals USING (state_id, msa_id) LEFT JOIN area_state USING (state_id)
WHERE NOT is_visited AND edit_kind <> 'delete' AND is_legacy IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY state_id, msa_id ORDER BY edited_at, edit_id) = 1
