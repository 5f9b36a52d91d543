SELECT id AS cert_id, 'hospital' AS population, age FROM deaths WHERE in_hospital
UNION ALL SELECT id, 'men', age FROM deaths WHERE sex = 1 AND age BETWEEN 16 AND 59
UNION ALL SELECT id, 'women', age FROM deaths WHERE sex = 0 AND age BETWEEN 16 AND 54
