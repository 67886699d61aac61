SELECT state_id, count(*) AS photo_rows, count(*) - count(day) AS unreadable_rows, max(photo_latest) AS latest_text,
       max(day) AS latest_date, coalesce(first(day ORDER BY photo_latest DESC) = max(day), false) AS text_is_latest
FROM msa_visit JOIN typed_dates ON photo_latest = text
WHERE state_id IS NOT NULL
GROUP BY state_id
