WITH links AS (
    SELECT 'death_cause.pid' AS link, pid AS held, pid IN (SELECT id FROM cert) AS found FROM death_cause
    UNION ALL SELECT 'death_content.pid', pid, pid IN (SELECT id FROM cert) FROM death_content
    UNION ALL SELECT 'cert.prev_id', prev_id, prev_id IN (SELECT id FROM cert) FROM cert
    UNION ALL SELECT 'cert.lpu', lpu, lpu IN (SELECT id FROM facility) FROM cert
    UNION ALL SELECT 'hosp_history.lpu', lpu, lpu IN (SELECT id FROM facility) FROM hosp_history
    UNION ALL SELECT 'facility.parent_id', parent_id, parent_id IN (SELECT id FROM facility) FROM facility
    UNION ALL SELECT 'hosp_history.patient', patient, patient IN (SELECT id FROM medcard) FROM hosp_history),
names AS (
    SELECT unnest(['death_cause.pid', 'death_content.pid', 'cert.prev_id', 'cert.lpu',
                   'hosp_history.lpu', 'facility.parent_id', 'hosp_history.patient']) AS link)
SELECT names.link, count(links.link) AS total_rows, count(links.link) - count(held) AS null_rows,
       count(held) FILTER (NOT found) AS orphan_rows,
       count(DISTINCT held) FILTER (NOT found) AS orphan_values
FROM names LEFT JOIN links ON links.link = names.link GROUP BY names.link
