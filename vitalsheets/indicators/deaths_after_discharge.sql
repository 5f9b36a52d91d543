SELECT d.id AS cert_id, s.id AS stay_id, s.lpu AS discharge_lpu,
       (death_day - s.date_out::DATE)::INT AS days_after
FROM deaths d JOIN stays s ON s.agent = d.agent AND s.date_out <= d.date_death
WHERE hosp_result = 92094101
QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY s.date_out DESC, s.id DESC) = 1 AND days_after <= 30
