SELECT id AS cert_id, agent, c_num_char, status, date_death, year(entered_at)::INT AS batch_year
FROM certs c WHERE NOT EXISTS (FROM cert other WHERE other.prev_id = c.id AND other.id <> c.id)
