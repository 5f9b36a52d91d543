SELECT id AS cert_id, full_years, age AS computed_age,
       coalesce(full_years BETWEEN 16 AND oldest, false)
           <> coalesce(age BETWEEN 16 AND oldest, false) AS changes_sheet
FROM (SELECT *, CASE sex WHEN 1 THEN 59 WHEN 0 THEN 54 END AS oldest FROM deaths)
WHERE full_years IS DISTINCT FROM age
