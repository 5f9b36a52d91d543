SELECT id AS cert_id, max(COLUMNS('_[1-5]$'))
FROM certs LEFT JOIN cause_cells ON pid = id GROUP BY id
