WITH versions AS (
    SELECT DISTINCT pid, code, disease, period_text, mkb FROM causes WHERE code BETWEEN 1 AND 5),
shown AS (
    SELECT pid, code, count(*)::INT AS variants, max(disease) AS disease,
           max(period_text) AS period_text, max(mkb) AS mkb
    FROM versions GROUP BY pid, code HAVING count(*) > 1)
SELECT *, NOT EXISTS (
    FROM versions v
    WHERE v.pid = s.pid AND v.code = s.code AND v.disease IS NOT DISTINCT FROM s.disease
      AND v.period_text IS NOT DISTINCT FROM s.period_text AND v.mkb IS NOT DISTINCT FROM s.mkb
) AS spliced
FROM shown s
