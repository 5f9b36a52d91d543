WITH strata AS (
    SELECT report_year, sex, age_band, sum(residents) AS residents
    FROM resident
    WHERE report_year IS NOT NULL AND sex IN (0, 1) AND resident.residents > 0
      AND age_band BETWEEN 0 AND 85 AND age_band % 5 = 0
    GROUP BY report_year, sex, age_band
    QUALIFY count(*) OVER (PARTITION BY report_year, sex) = 18),
died AS (
    SELECT id, year(date_death) AS report_year, sex, least(full_years // 5 * 5, 85) AS age_band, underlying_mkb
    FROM deaths LEFT JOIN underlying USING (id) WHERE full_years >= 0),
bands AS (
    SELECT report_year, sex, without_group, age_band, residents,
           count(id) FILTER (g.report_id IS NULL) AS dead, dead / residents AS m
    FROM strata CROSS JOIN (SELECT report_id AS without_group FROM report_rule UNION SELECT NULL)
    LEFT JOIN died USING (report_year, sex, age_band)
    LEFT JOIN code_groups g ON g.mkb = underlying_mkb AND g.report_id = without_group
    GROUP BY report_year, sex, without_group, age_band, residents),
lived AS (
    SELECT *, coalesce(product(exp(-5 * m)) OVER younger, 1) AS surviving,
           CASE WHEN age_band = 85 THEN 1 / nullif(m, 0) WHEN m = 0 THEN 5 ELSE (1 - exp(-5 * m)) / m END AS years
    FROM bands
    WINDOW younger AS (PARTITION BY report_year, sex, without_group ORDER BY age_band
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT report_year, sex, without_group, age_band, residents, dead AS deaths, surviving,
       if(bool_and(years IS NOT NULL) OVER older, sum(surviving * years) OVER older / surviving, NULL)
           AS life_expectancy
FROM lived
WINDOW older AS (PARTITION BY report_year, sex, without_group ORDER BY age_band DESC)
