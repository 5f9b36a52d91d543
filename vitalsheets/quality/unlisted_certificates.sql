SELECT id AS cert_id,
       CASE WHEN count(pid) = 0 THEN 'no_cause' WHEN count(mkb) = 0 THEN 'no_code' ELSE 'no_rule'
       END AS reason,
       string_agg(DISTINCT mkb, ';' ORDER BY mkb) AS mkb_list
FROM deaths LEFT JOIN chain ON pid = id
WHERE id NOT IN (SELECT id FROM members) GROUP BY id
