WITH persons AS (
    SELECT agent FROM deaths WHERE in_hospital UNION SELECT agent FROM stays WHERE fatal),
same_day AS (
    SELECT d.agent, d.lpu = s.lpu AS same_lpu
    FROM deaths d JOIN stays s ON s.agent = d.agent AND s.date_out::DATE = d.death_day
    WHERE d.in_hospital AND s.fatal)
SELECT agent,
       (SELECT count(*) FROM deaths WHERE agent = p.agent AND in_hospital) AS hospital_certificates,
       (SELECT count(*) FROM stays WHERE agent = p.agent AND fatal) AS fatal_stays,
       CASE WHEN NOT EXISTS (FROM stays WHERE agent = p.agent AND fatal) THEN 'no_stay'
            WHEN NOT EXISTS (FROM deaths WHERE agent = p.agent) THEN 'no_certificate'
            WHEN NOT EXISTS (FROM deaths WHERE agent = p.agent AND in_hospital) THEN 'other_place'
            WHEN EXISTS (FROM same_day WHERE agent = p.agent AND same_lpu) THEN 'agree'
            WHEN EXISTS (FROM same_day WHERE agent = p.agent) THEN 'other_facility'
            ELSE 'other_day' END AS verdict
FROM persons p WHERE agent IS NOT NULL
