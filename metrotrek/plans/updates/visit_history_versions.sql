SELECT edit_id, state_id, msa_id, miles_walked, photo_count, photo_latest, is_legacy, edited_at AS valid_from,
       lead(edited_at) OVER (PARTITION BY state_id, msa_id ORDER BY edited_at, edit_id) AS valid_to,
       valid_to IS NULL AS is_current
FROM keyed_edits QUALIFY edit_kind <> 'delete'
