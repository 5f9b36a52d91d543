WITH workers AS (
    SELECT id, year(date_death)::INT AS death_year, sex, if(sex = 1, 60, 55) - age AS lost,
           sum(lost) OVER (PARTITION BY year(date_death), sex) AS all_lost
    FROM deaths WHERE sex IN (0, 1) AND age >= 16 AND lost > 0)
SELECT report_id, death_year, sex, count(*) AS deaths, sum(lost)::BIGINT AS years_lost,
       sum(lost) / max(all_lost) AS loss_share
FROM workers JOIN members USING (id) GROUP BY ALL
