WITH records AS (
    SELECT 'cert' AS table_name, to_json(t) AS record FROM cert t
    UNION ALL SELECT 'death_cause', to_json(t) FROM death_cause t
    UNION ALL SELECT 'death_content', to_json(t) FROM death_content t
    UNION ALL SELECT 'facility', to_json(t) FROM facility t
    UNION ALL SELECT 'registration', to_json(t) FROM registration t
    UNION ALL SELECT 'address', to_json(t) FROM address t
    UNION ALL SELECT 'medcard', to_json(t) FROM medcard t
    UNION ALL SELECT 'hosp_history', to_json(t) FROM hosp_history t)
SELECT table_name, column_name, count(record) AS row_count,
       count(record) - count(nullif(record ->> column_name, '')) AS null_count,
       count(DISTINCT nullif(record ->> column_name, '')) AS distinct_count
FROM information_schema.columns LEFT JOIN records USING (table_name)
WHERE table_name IN ('cert', 'death_cause', 'death_content', 'facility', 'registration', 'address',
                     'medcard', 'hosp_history')
GROUP BY ALL
