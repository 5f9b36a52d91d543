WITH period AS (SELECT DATE '2022-01-01' AS first_day, DATE '2024-12-15' AS last_day),
-- include plans/standard_forms.sql
-- include plans/line_lists.sql
SELECT form, report_id, sheet,
       (SELECT first_day FROM period) AS period_start, (SELECT last_day FROM period) AS period_finish,
       if(with_outcome, 31, 30) AS column_count, count(lines.sex) AS row_count
FROM sheets LEFT JOIN lines USING (form, report_id, sheet)
GROUP BY form, report_id, sheet, with_outcome
