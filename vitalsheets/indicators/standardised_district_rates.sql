WITH cells AS (
    SELECT district, report_year, sex, age_band, sum(residents) AS n,
           [8, 7, 7, 7, 7, 7, 7, 7, 7, 7, 7, 6, 5, 4, 3, 2, 1, 1][age_band // 5 + 1] AS weight
    FROM resident
    WHERE district <> '' AND report_year IS NOT NULL AND sex IN (0, 1) AND residents > 0
      AND age_band BETWEEN 0 AND 85 AND age_band % 5 = 0
    GROUP BY district, report_year, sex, age_band),
died AS (
    SELECT coalesce(nullif(trim(regexp_extract(address_registered, '^([^,]*),', 1), ' '), ''), 'unknown') AS district,
           year(date_death) AS report_year, sex, least(full_years // 5 * 5, 85) AS age_band,
           [report_id] AS wrapped_id, count(*) AS dead
    FROM deaths LEFT JOIN homes USING (id)
    JOIN (FROM members UNION ALL SELECT id, NULL FROM deaths) USING (id)
    WHERE full_years >= 0 GROUP BY ALL),
filled AS (
    SELECT *, coalesce(dead, 0) AS d,
           weight / sum(weight) OVER (PARTITION BY district, report_year, sex, wrapped_id) AS w,
           sum(coalesce(dead, 0)) OVER region / sum(n) OVER region AS regional_rate
    FROM cells CROSS JOIN (SELECT [report_id] AS wrapped_id FROM report_rule UNION SELECT [NULL])
    LEFT JOIN died USING (district, report_year, sex, age_band, wrapped_id)
    WINDOW region AS (PARTITION BY wrapped_id, report_year, sex, age_band))
SELECT district, report_year, sex, wrapped_id[1] AS report_id, sum(n) AS residents, sum(d) AS deaths,
       100000 * sum(w * d / n) AS standardised_rate,
       100000 * sqrt(sum(w * w * d / n / n)) AS standard_error,
       sum(n * regional_rate) AS expected, sum(d) / nullif(expected, 0) AS mortality_ratio
FROM filled GROUP BY district, report_year, sex, wrapped_id
