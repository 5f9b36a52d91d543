WITH period AS (SELECT DATE '2024-01-01' AS first_day, DATE '2024-11-30' AS last_day),
-- include plans/standard_forms.sql
early_deaths AS (FROM deaths WHERE entered_at < DATE '2024-12-01'),
early_cells AS (FROM cause_cells WHERE entered_at < DATE '2024-12-01'),
earlier AS (
    WITH deaths AS (FROM early_deaths), cause_cells AS (FROM early_cells),
         chain AS (FROM early_cells WHERE code BETWEEN 1 AND 3),
-- include plans/line_lists.sql
    FROM lines WHERE form = 'hospstat'),
later AS (
    WITH
-- include plans/line_lists.sql
    FROM lines WHERE form = 'hospstat'),
added AS (FROM later EXCEPT ALL FROM earlier),
removed AS (FROM earlier EXCEPT ALL FROM later)
SELECT s.report_id,
       (SELECT count(*) FROM earlier WHERE report_id = s.report_id) AS rows_before,
       (SELECT count(*) FROM later WHERE report_id = s.report_id) AS rows_after,
       (SELECT count(*) FROM added WHERE report_id = s.report_id) AS rows_added,
       (SELECT count(*) FROM removed WHERE report_id = s.report_id) AS rows_removed
FROM sheets s WHERE form = 'hospstat'
