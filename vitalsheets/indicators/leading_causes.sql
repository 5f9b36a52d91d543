WITH counts AS (
    SELECT year(date_death)::INT AS death_year, sex, least(full_years // 10 * 10, 90) AS age_band,
           underlying_mkb[:3] AS category, count(*) AS deaths
    FROM deaths JOIN underlying USING (id)
    WHERE date_death IS NOT NULL AND sex IN (0, 1) AND full_years >= 0 GROUP BY ALL)
SELECT death_year, sex, age_band,
       row_number() OVER (PARTITION BY death_year, sex, age_band ORDER BY deaths DESC, category)::INT AS rank_no,
       category, deaths, deaths / sum(deaths) OVER (PARTITION BY death_year, sex, age_band) AS proportion
FROM counts QUALIFY rank_no <= 10
