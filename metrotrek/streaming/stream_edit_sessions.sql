WITH marked AS (
    SELECT *, edited_at > lag(edited_at) OVER (PARTITION BY state_id, msa_id ORDER BY edited_at) + INTERVAL 30 MINUTES
              AS follows_pause
    FROM keyed_edits
)
SELECT state_id, msa_id, min(edited_at) AS session_start, max(edited_at) AS session_end, count(*) AS edits,
       max(photo_count) AS max_photo_count
FROM (SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY state_id, msa_id ORDER BY edited_at) AS pauses
      FROM marked)
GROUP BY state_id, msa_id, pauses
