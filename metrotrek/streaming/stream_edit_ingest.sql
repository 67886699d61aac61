SELECT edit_id, state_id, msa_id, edit_kind, edited_at, edited_at::DATE AS edit_day,
       CASE WHEN state_id IS NULL OR msa_id IS NULL THEN 'rejected' WHEN synced_at < edited_at THEN 'clock_ahead'
            WHEN synced_at > edited_at + INTERVAL 24 HOURS THEN 'late' ELSE 'on_time' END AS status
FROM edits
