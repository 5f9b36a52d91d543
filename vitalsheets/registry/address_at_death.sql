SELECT id AS cert_id, address_registered, address_actual FROM certs LEFT JOIN homes USING (id)
