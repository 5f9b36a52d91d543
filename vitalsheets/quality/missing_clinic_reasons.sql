WITH progress AS (
    SELECT id, max(CASE WHEN pid IS NULL THEN 1
                        WHEN serving IS NOT TRUE THEN 2
                        WHEN (begin_date < date_death) IS NOT TRUE THEN 3
                        WHEN end_date::DATE < death_day - 5 THEN 4
                        WHEN end_date::DATE > DATE '2024-12-16' THEN 5
                        WHEN clinic IS NULL THEN 6
                        ELSE 7 END) AS failed_test
    FROM deaths LEFT JOIN registrations ON pid = agent WHERE date_death IS NOT NULL GROUP BY id)
SELECT id AS cert_id,
       ['no_registration', 'other_purpose', 'not_begun', 'ended_before', 'ends_in_future',
        'unnamed'][failed_test] AS reason
FROM progress WHERE failed_test < 7
