WITH period AS (SELECT DATE '2022-01-01' AS first_day, DATE '2024-12-15' AS last_day),
report_codes AS (
    SELECT DISTINCT 'list' AS report_id, mkb, false AS only_itself FROM causes
    WHERE mkb = 'I50.9' OR starts_with(mkb, 'J18') OR (mkb >= 'J12%' AND mkb < 'J17')),
sheets(form, report_id, sheet, only_places, only_sex, oldest, with_outcome) AS (
    VALUES ('ad_hoc', 'list', 'all', NULL::TEXT[], NULL, NULL, false)),
-- include plans/line_lists.sql
SELECT * EXCLUDE (form, report_id, sheet, outcome_facility) FROM lines
