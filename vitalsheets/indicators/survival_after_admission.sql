WITH entries AS (
    SELECT agent, report_id, min(date_in::DATE) AS entry_day
    FROM stays JOIN code_groups USING (mkb)
    WHERE agent IS NOT NULL AND date_in::DATE BETWEEN DATE '2022-01-01' AND DATE '2024-12-15' GROUP BY ALL),
followed AS (
    SELECT report_id, coalesce(died_on <= DATE '2024-12-15', false) AS died,
           if(died, died_on, DATE '2024-12-15') - entry_day AS day_no
    FROM entries LEFT JOIN (SELECT agent, min(death_day) AS died_on FROM deaths GROUP BY agent) USING (agent)
    WHERE coalesce(died_on >= entry_day, true)),
days AS (
    SELECT report_id, day_no,
           (SELECT count(*) FROM followed o WHERE o.report_id = f.report_id AND o.day_no >= f.day_no) AS at_risk,
           count(*) FILTER (died) AS dead, count(*) FILTER (NOT died) AS censored
    FROM followed f GROUP BY report_id, day_no)
SELECT report_id, day_no, at_risk, dead AS deaths, censored,
       product(1 - dead / at_risk) OVER (PARTITION BY report_id ORDER BY day_no) AS survival
FROM days
