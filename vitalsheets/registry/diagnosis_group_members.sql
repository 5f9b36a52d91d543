SELECT report_id, id AS cert_id, min(code) AS first_code, count(DISTINCT mkb)::INT AS matching_codes
FROM certs JOIN chain ON pid = id JOIN code_groups USING (mkb) GROUP BY ALL
