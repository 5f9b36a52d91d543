-- The rows of every sheet. Needs `period`, `sheets` and the causes that each report shows, `listed_causes`.
merged AS (
    SELECT s.form, s.report_id, s.sheet, f.fullname AS facility, d.c_num_char, d.date_out, d.status,
           if(d.sex = 0, 2, 1) AS sex, d.birthdate, d.date_death, d.full_years,
           d.surname, d.firstname, d.lastname, p.dir_place, max(COLUMNS('_[1-5]$')),
           h.address_registered, h.address_actual, served.clinic, o.outcome_facility
    FROM deaths d
    JOIN listed_causes c ON c.pid = d.id
    JOIN sheets s ON s.report_id = c.report_id
    LEFT JOIN places p ON p.pid = d.id
    LEFT JOIN facilities f ON f.id = d.lpu
    LEFT JOIN homes h ON h.id = d.id
    LEFT JOIN served ON served.id = d.id
    LEFT JOIN outcomes o ON o.agent = if(s.with_outcome, d.agent, NULL)
    WHERE d.death_day BETWEEN (SELECT first_day FROM period) AND (SELECT last_day FROM period)
      AND (s.only_places IS NULL OR list_contains(s.only_places, p.dir_place))
      AND (s.only_sex IS NULL OR (d.sex = s.only_sex AND d.age BETWEEN 16 AND s.oldest))
    GROUP BY ALL),
lines AS (
    SELECT * REPLACE (strftime(date_out, '%d.%m.%Y') AS date_out,
                      strftime(birthdate, '%d.%m.%Y') AS birthdate,
                      strftime(date_death, '%d.%m.%Y') AS date_death)
    FROM merged)
