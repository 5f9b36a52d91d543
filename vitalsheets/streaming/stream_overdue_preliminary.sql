WITH preliminary AS (
    SELECT id AS cert_id, lpu, entered_at + INTERVAL 45 DAYS AS due_at
    FROM deaths WHERE status = 'предварительное')
SELECT * FROM preliminary
WHERE due_at < (SELECT max(entered_at) FROM cert)
  AND NOT EXISTS (FROM cert WHERE prev_id = cert_id AND id <> cert_id AND entered_at <= due_at)
