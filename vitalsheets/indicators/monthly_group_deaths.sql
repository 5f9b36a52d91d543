WITH calendar AS (
    SELECT DISTINCT report_id,
           unnest(generate_series(DATE '2022-01-01', DATE '2024-11-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM report_rule),
counted AS (
    SELECT report_id, date_trunc('month', date_death) AS died
    FROM deaths JOIN members USING (id) WHERE in_hospital)
SELECT report_id, month_start,
       count(*) FILTER (died = month_start) AS deaths,
       count(*) FILTER (year(died) = year(month_start) AND died <= month_start) AS year_to_date,
       if(year(month_start) > 2022,
          count(*) FILTER (year(died) = year(month_start) - 1 AND month(died) <= month(month_start)),
          NULL) AS previous_year_to_date,
       year_to_date / nullif(previous_year_to_date, 0) AS ratio
FROM calendar LEFT JOIN counted USING (report_id) GROUP BY report_id, month_start
