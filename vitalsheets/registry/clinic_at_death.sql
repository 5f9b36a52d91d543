SELECT id AS cert_id, clinic, coalesce(served.registrations, 0) AS registrations
FROM certs LEFT JOIN served USING (id)
