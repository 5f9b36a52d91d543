SELECT report_id,
       ['facility_place', 'facility', 'place', 'total'][grouping(lpu, in_hospital) + 1] AS breakdown,
       lpu, in_hospital, count(*) AS certificates, count(DISTINCT agent) AS persons,
       avg(full_years) AS mean_age
FROM deaths JOIN members USING (id)
WHERE death_day BETWEEN DATE '2024-01-01' AND DATE '2024-11-30'
GROUP BY report_id, CUBE (lpu, in_hospital)
