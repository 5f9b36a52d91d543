SELECT fullname AS facility, outcome_facility, count(DISTINCT d.id) AS certificates
FROM deaths d LEFT JOIN facilities f ON f.id = d.lpu LEFT JOIN outcomes USING (agent) GROUP BY ALL
