WITH period AS (SELECT DATE '2024-01-01' AS first_day, DATE '2024-11-30' AS last_day),
-- include plans/standard_forms.sql
-- include plans/line_lists.sql
SELECT report_id, sheet,
       row_number() OVER (
           PARTITION BY report_id, sheet
           ORDER BY facility NULLS LAST, c_num_char NULLS LAST, clinic NULLS LAST) AS row_no,
       facility, c_num_char, clinic
FROM lines WHERE form = 'trudstat'
