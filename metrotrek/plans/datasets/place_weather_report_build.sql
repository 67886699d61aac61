SELECT section, position::INTEGER AS position, msa_id, state_id, month, weather_dusk, weather_noon, weather,
       (SELECT count(*) FROM penalties) AS total_rows
FROM (
    SELECT 'top' AS section, *,
           row_number() OVER (ORDER BY weather DESC, msa_id, state_id, month_num, weather_dusk) AS position
    FROM penalties QUALIFY position <= 20
    UNION ALL
    SELECT 'spot', *, row_number() OVER (ORDER BY weather, msa_id, state_id, month_num, weather_dusk)
    FROM penalties WHERE msa_id = 'Quillmere ZQ'
)
