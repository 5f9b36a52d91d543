WITH known_places AS (
    SELECT pid, count(DISTINCT dir_place) AS different FROM places
    WHERE dir_place IN ('1', '2', '3', '4', '5') GROUP BY pid)
SELECT id AS cert_id, 'no_death_date' AS fault FROM certs WHERE date_death IS NULL
UNION ALL SELECT id, 'no_birthdate' FROM certs WHERE birthdate IS NULL
UNION ALL SELECT id, 'future_death' FROM certs WHERE death_day > DATE '2024-12-16'
UNION ALL SELECT id, 'born_after_death' FROM certs WHERE birth_day > death_day
UNION ALL SELECT id, 'issued_before_death' FROM certs WHERE date_out::DATE < death_day
UNION ALL SELECT id, 'bad_sex' FROM certs WHERE sex IS NULL OR sex NOT IN (0, 1)
UNION ALL SELECT c.id, 'unknown_facility' FROM certs c ANTI JOIN facility f ON f.id = c.lpu
UNION ALL SELECT id, 'no_number' FROM certs WHERE c_num_char IS NULL
UNION ALL SELECT id, 'shared_number' FROM certs QUALIFY count(c_num_char) OVER (PARTITION BY c_num_char) > 1
UNION ALL SELECT id, 'no_cause' FROM certs WHERE id NOT IN (SELECT pid FROM chain WHERE mkb IS NOT NULL)
UNION ALL SELECT id, 'no_place' FROM certs ANTI JOIN known_places ON pid = id
UNION ALL SELECT id, 'several_places' FROM certs JOIN known_places ON pid = id WHERE different > 1
