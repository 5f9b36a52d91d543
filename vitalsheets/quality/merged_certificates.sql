SELECT d.id AS cert_id, min(d.id) OVER alike AS first_id, count(*) OVER alike AS group_size
FROM deaths d LEFT JOIN facilities f ON f.id = d.lpu
WINDOW alike AS (PARTITION BY fullname, c_num_char, date_out, status, if(sex = 0, 2, 1), birthdate,
                              date_death, full_years, surname, firstname, lastname)
QUALIFY group_size > 1
