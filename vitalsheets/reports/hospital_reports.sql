WITH period AS (SELECT DATE '2024-01-01' AS first_day, DATE '2024-11-30' AS last_day),
-- include plans/standard_forms.sql
-- include plans/line_lists.sql
SELECT * EXCLUDE (form, sheet) FROM lines WHERE form = 'hospstat'
