WITH judged AS (
    SELECT id,
           CASE WHEN id IN (SELECT pid FROM chain WHERE mkb[:3] = 'I63') THEN 'same'
                WHEN id IN (SELECT pid FROM chain WHERE mkb[:3] IN ('I65', 'I66')) THEN 'truncated'
                WHEN id IN (SELECT pid FROM causes WHERE mkb[:3] IN ('I65', 'I66')) THEN 'extra'
           END AS verdict
    FROM deaths WHERE id IN (SELECT pid FROM chain))
SELECT id AS cert_id, verdict,
       count(DISTINCT code) FILTER (verdict = 'same' OR mkb[:3] IN ('I65', 'I66'))::INT AS lines_written,
       count(DISTINCT code) FILTER (verdict <> 'extra')::INT AS lines_intended
FROM judged JOIN causes ON pid = id
WHERE verdict IS NOT NULL AND code BETWEEN 1 AND 5 GROUP BY id, verdict
