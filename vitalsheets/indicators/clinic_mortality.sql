WITH attached AS (
    SELECT DISTINCT pid, clinic, report_year
    FROM (SELECT *, unnest([2022, 2023, 2024]) AS report_year FROM registrations)
    WHERE serving AND clinic IS NOT NULL
      AND make_date(report_year, 1, 1) BETWEEN begin_date::DATE AND coalesce(end_date::DATE, 'infinity')),
counted AS (
    SELECT clinic, report_year, count(DISTINCT pid) AS persons, count(DISTINCT agent) AS deaths
    FROM attached LEFT JOIN deaths ON agent = pid AND year(date_death) = report_year GROUP BY ALL)
SELECT *, 1000 * deaths / persons AS per_thousand FROM counted
