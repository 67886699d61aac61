WITH batches AS (SELECT DISTINCT date_trunc('month', synced_at)::DATE AS batch_month FROM keyed_edits),
after_batch AS (
    SELECT batch_month, g.state_id, g.is_visited AS on_sheet,
           if(edit_id IS NULL, g.is_visited, edit_kind <> 'delete' AND is_legacy IS NOT NULL) AS is_visited
    FROM (SELECT *, unnest((SELECT list(batch_month) FROM batches)) AS batch_month FROM goals) g
    LEFT JOIN keyed_edits e
        ON e.state_id = g.state_id AND e.msa_id = g.msa_id AND date_trunc('month', synced_at) <= batch_month
    QUALIFY row_number() OVER (PARTITION BY batch_month, g.state_id, g.msa_id ORDER BY edited_at DESC, edit_id DESC) = 1
),
counts AS (
    SELECT batch_month, state_id, count(*) AS goals, count(*) FILTER (is_visited) AS visited,
           count(*) FILTER (on_sheet) AS on_sheet
    FROM after_batch GROUP BY ALL
)
SELECT batch_month, state_id, goals, visited,
       visited - lag(visited, 1, on_sheet) OVER (PARTITION BY state_id ORDER BY batch_month) AS visited_change
FROM counts
