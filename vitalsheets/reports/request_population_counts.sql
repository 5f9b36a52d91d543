WITH
-- include reports/settled_requests.sql
, asked AS (
    SELECT *, 'hospital' AS population FROM requests WHERE want_hospital = 'y'
    UNION ALL
    SELECT *, unnest(['men', 'women']) FROM requests WHERE want_working_age = 'y')
SELECT request_id, population,
       count(id) FILTER (CASE population
           WHEN 'hospital' THEN in_hospital
           WHEN 'men' THEN sex = 1 AND age BETWEEN 16 AND 59
           ELSE sex = 0 AND age BETWEEN 16 AND 54 END) AS certificates
FROM asked LEFT JOIN deaths ON death_day BETWEEN period_start AND period_finish
WHERE period_start IS NOT NULL AND period_finish IS NOT NULL
GROUP BY ALL
