SELECT state_id, edited_at::DATE AS day, count(*) AS edits, count(*) FILTER (edit_kind = 'delete') AS deletes,
       count(DISTINCT msa_id) AS metros, count(*) FILTER (synced_at > edited_at + INTERVAL 24 HOURS) AS late_edits
FROM keyed_edits GROUP BY ALL
