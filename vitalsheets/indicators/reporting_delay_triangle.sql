WITH lagged AS (
    SELECT date_trunc('month', date_death)::DATE AS month_start,
           greatest(0, datediff('month', date_death, entered_at)) AS lag
    FROM deaths WHERE death_day BETWEEN DATE '2022-01-01' AND DATE '2024-11-30')
SELECT month_start, lag_months, count(*) FILTER (lag = lag_months) AS entered,
       count(*) FILTER (lag <= lag_months) AS entered_so_far, entered_so_far / count(*) AS completeness
FROM (SELECT *, unnest(generate_series(0, datediff('month', month_start, DATE '2024-12-01')))::INT AS lag_months
      FROM lagged)
GROUP BY month_start, lag_months
