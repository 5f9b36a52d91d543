WITH period AS (SELECT DATE '2024-01-01' AS first_day, DATE '2024-11-30' AS last_day),
-- include plans/standard_forms.sql
-- include plans/line_lists.sql
, cells AS (
    SELECT form, report_id, sheet, [sex, full_years] AS numbers,
           list_value(*COLUMNS(* EXCLUDE (form, report_id, sheet, sex, full_years))) AS texts
    FROM lines)
SELECT form, report_id, if(sheets.sheet = 'all', 'Sheet1', sheets.sheet) AS sheet,
       if(sheets.sheet = 'женщины', 2, 1) AS sheet_no, if(with_outcome, 31, 30) AS column_count,
       count(numbers) AS row_count, coalesce(sum(list_count(numbers)), 0) AS number_cells,
       coalesce(sum(list_count(texts)), 0) AS text_cells, coalesce(sum(list_sum(numbers)), 0) AS number_sum,
       coalesce(sum(length(array_to_string(texts, ''))), 0) AS total_chars
FROM sheets LEFT JOIN cells USING (form, report_id, sheet)
GROUP BY form, report_id, sheets.sheet, with_outcome
