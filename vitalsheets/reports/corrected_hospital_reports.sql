WITH period AS (SELECT DATE '2024-01-01' AS first_day, DATE '2024-11-30' AS last_day),
-- include plans/standard_forms.sql
-- include quality/clean_codes.sql
, repaired_cells AS (
    SELECT COLUMNS('^(pid|code|disease|period)'),
           if(COLUMNS('^mkb') IS NULL, NULL, coalesce(clean_mkb, c.mkb))
    FROM cause_cells c LEFT JOIN clean_codes USING (mkb)),
in_force AS (
    FROM deaths d WHERE NOT EXISTS (FROM cert other WHERE other.prev_id = d.id AND other.id <> d.id))
FROM (
    WITH deaths AS (FROM in_force),
    cause_cells AS (
        SELECT pid, code, mkb, COLUMNS('_1$'), COLUMNS('_2$'), COLUMNS('_3$'), COLUMNS('_4$'),
               COLUMNS('_5$')
        FROM repaired_cells),
    chain AS (FROM repaired_cells WHERE code BETWEEN 1 AND 3),
    report_codes AS (
        SELECT DISTINCT report_id, mkb, false AS only_itself
        FROM report_parts JOIN (SELECT DISTINCT mkb FROM repaired_cells)
            ON if(part = 'I20', mkb = 'I20.0', mkb[:3] BETWEEN part[:3] AND part[-3:])),
-- include plans/line_lists.sql
    SELECT * EXCLUDE (form, sheet) FROM lines WHERE form = 'hospstat')
