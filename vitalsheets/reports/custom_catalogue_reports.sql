WITH period AS (SELECT DATE '2024-01-01' AS first_day, DATE '2024-11-30' AS last_day),
report_codes AS (SELECT *, false AS only_itself FROM code_groups),
sheets AS (
    SELECT 'custom' AS form, report_id, unnest([
        {sheet: 'hospital', only_places: ['2', '3'], only_sex: NULL, oldest: NULL,
         with_outcome: bool_or(regexp_matches(concat(lo, ' ', hi), 'I2[0124]'))},
        {sheet: 'men', only_places: NULL, only_sex: 1, oldest: 64, with_outcome: false},
        {sheet: 'women', only_places: NULL, only_sex: 0, oldest: 59, with_outcome: false}
    ], max_depth := 2)
    FROM report_rule GROUP BY report_id),
-- include plans/line_lists.sql
SELECT * EXCLUDE (form) FROM lines
