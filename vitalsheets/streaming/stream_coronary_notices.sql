SELECT DISTINCT id AS cert_id, mkb, lpu, date_death
FROM deaths d JOIN chain c ON pid = id
WHERE (mkb = 'I20.0' OR mkb[:3] IN ('I21', 'I22', 'I24'))
  AND c.entered_at BETWEEN d.entered_at - INTERVAL 24 HOURS AND d.entered_at + INTERVAL 720 HOURS
