SELECT coalesce(nullif(trim(regexp_extract(address_registered, '^([^,]*),', 1), ' '), ''), 'unknown') AS district,
       year(date_death)::INT AS death_year, count(*) AS deaths,
       count(*) FILTER (in_hospital) AS hospital_deaths
FROM deaths LEFT JOIN homes USING (id) WHERE date_death IS NOT NULL GROUP BY ALL
