SELECT state_id, msa_id, miles_walked, photo_count, photo_latest, is_legacy, edit_id
FROM deciding_edits WHERE edit_kind <> 'delete'
UNION ALL
SELECT state_id, msa_id, if(isnan(miles_walked), NULL, miles_walked), photo_count, photo_latest, is_legacy, NULL
FROM msa_visit ANTI JOIN deciding_edits USING (state_id, msa_id)
