WITH period AS (SELECT DATE '2022-01-01' AS first_day, DATE '2024-12-15' AS last_day),
listed_causes AS (
    SELECT DISTINCT cc.*, unnest([
        if(cc1.mkb LIKE 'I2_.0', 'pattern', NULL),
        if(cc1.mkb LIKE 'I2%' AND NOT (cc1.mkb LIKE 'I25%' OR cc1.mkb IN ('I26.0', 'I26.9')), 'excluding', NULL),
        if(cc1.mkb LIKE '%.9' AND cc1.mkb != 'I50.9' AND cc1.mkb NOT BETWEEN 'C00%' AND 'C44.9', 'unspecified', NULL),
        if(cc1.mkb IS NULL, 'uncoded', NULL),
        if(cc1.mkb LIKE 'K70%' OR cc.mkb LIKE 'F1_%', 'mixed', NULL)]) AS report_id
    FROM cause_cells cc JOIN (SELECT DISTINCT pid, mkb FROM chain) cc1 USING (pid)),
sheets(form, report_id, sheet, only_places, only_sex, oldest, with_outcome) AS (
    SELECT DISTINCT 'conditions', report_id, 'all', NULL::TEXT[], NULL::INT, NULL::INT, false FROM listed_causes),
-- include plans/lines_of_causes.sql
SELECT * EXCLUDE (form, sheet, outcome_facility) FROM lines
