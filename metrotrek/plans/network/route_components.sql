WITH RECURSIVE links (a, b) AS (SELECT msa_start, msa_end FROM segments UNION SELECT msa_end, msa_start FROM segments),
labels (msa_id, component) USING KEY (msa_id) AS (
    SELECT DISTINCT a, a FROM links WHERE a IS NOT NULL
    UNION ALL
    SELECT b, min(changed.component)
    FROM labels changed JOIN links ON a = changed.msa_id JOIN recurring.labels known ON known.msa_id = b
    WHERE changed.component < known.component GROUP BY b
)
SELECT msa_id, component, count(*) OVER (PARTITION BY component) AS component_size FROM labels
