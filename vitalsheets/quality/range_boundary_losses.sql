WITH ranges(code_range, bound) AS (VALUES
    ('C00-C98', 'C98'), ('I20-I25', 'I26'), ('I60-I66', 'I67'), ('I60-I70', 'I70'),
    ('J00-J98', 'J99'), ('J12-J16', 'J17'), ('K00-K92', 'K93'), ('K25-K26', 'K27'),
    ('K70-K76', 'K77'), ('K85-K86', 'K87')),
codes AS (SELECT id, mkb FROM deaths JOIN chain ON pid = id),
written AS (
    SELECT DISTINCT code_range, id FROM ranges JOIN codes ON mkb >= code_range[:3] || '%' AND mkb < bound),
labelled AS (
    SELECT DISTINCT code_range, id FROM ranges JOIN codes ON mkb[:3] BETWEEN code_range[:3] AND code_range[5:])
SELECT code_range,
       (SELECT count(*) FROM written WHERE code_range = r.code_range) AS as_written,
       (SELECT count(*) FROM labelled WHERE code_range = r.code_range) AS as_labelled,
       (SELECT count(*) FROM (FROM labelled EXCEPT FROM written) WHERE code_range = r.code_range) AS lost
FROM ranges r
