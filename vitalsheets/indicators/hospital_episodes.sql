WITH marked AS (
    SELECT *, coalesce(max(date_out + to_hours(if(hosp_result = 92094133, 24, 0))) OVER earlier < date_in, true) AS opens
    FROM stays WHERE agent IS NOT NULL AND date_in <= date_out
    WINDOW earlier AS (PARTITION BY agent ORDER BY date_in, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY agent ORDER BY date_in, id) AS episode_no FROM marked)
SELECT agent, episode_no, min(date_in) AS started_at, max(date_out) AS ended_at,
       first(lpu ORDER BY date_in, id) AS first_lpu, first(mkb ORDER BY date_in, id) AS first_mkb,
       last(lpu ORDER BY date_out, id) AS last_lpu, count(*) AS stays, count(DISTINCT lpu) AS hospitals,
       coalesce(bool_or(fatal), false) AS fatal
FROM numbered GROUP BY agent, episode_no
