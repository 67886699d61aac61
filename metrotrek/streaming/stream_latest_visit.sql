SELECT state_id, msa_id, edits, edit_id, edited_at, edit_kind = 'delete' AS is_deleted,
       if(is_deleted, NULL, miles_walked) AS miles_walked, if(is_deleted, NULL, photo_count) AS photo_count,
       if(is_deleted, NULL, photo_latest) AS photo_latest, if(is_deleted, NULL, is_legacy) AS is_legacy
FROM deciding_edits
