-- The source tables with empty texts as nulls, and the notions that many statements share.
certs AS (
    SELECT * REPLACE (
               nullif(c_num_char, '') AS c_num_char, nullif(status, '') AS status,
               nullif(surname, '') AS surname, nullif(firstname, '') AS firstname,
               nullif(lastname, '') AS lastname),
           birthdate::DATE AS birth_day, date_death::DATE AS death_day,
           if(birthdate::DATE <= date_death::DATE,
              (strftime(date_death, '%Y%m%d')::INT - strftime(birthdate, '%Y%m%d')::INT) // 10000,
              NULL) AS age,
           id IN (SELECT pid FROM death_content WHERE dir_place = '3') AS in_hospital
    FROM cert),
deaths AS (SELECT * FROM certs WHERE c_kind = 2),
causes AS (
    SELECT * REPLACE (nullif(disease, '') AS disease, nullif(period_text, '') AS period_text,
                      nullif(mkb, '') AS mkb)
    FROM death_cause),
chain AS (SELECT * FROM causes WHERE code BETWEEN 1 AND 3),
places AS (SELECT pid, nullif(dir_place, '') AS dir_place FROM death_content),
facilities AS (SELECT id, nullif(fullname, '') AS fullname, parent_id FROM facility),
registrations AS (
    SELECT pid, begin_date, end_date, nullif(lpu_reg_name, '') AS clinic,
           register_purpose_id IN (100961855, 100961856, 113772191) AS serving
    FROM registration),
addresses AS (
    SELECT agent, kind, coalesce(begin_date, '-infinity'::DATE) AS first_day,
           coalesce(end_date, 'infinity'::DATE) AS last_day,
           nullif(if(kind = 0, short_text, full_text), '') AS address_text
    FROM address WHERE kind IN (0, 1)),
stays AS (
    SELECT h.* REPLACE (nullif(h.mkb, '') AS mkb), m.agent, h.hosp_result = 92094160 AS fatal
    FROM hosp_history h LEFT JOIN medcard m ON m.id = h.patient),
outcomes AS (
    SELECT DISTINCT s.agent, f.fullname AS outcome_facility
    FROM stays s LEFT JOIN facilities f ON f.id = s.lpu WHERE s.fatal),
code_groups AS (
    SELECT DISTINCT mkb, report_id
    FROM (SELECT mkb FROM causes UNION SELECT mkb FROM stays)
    JOIN report_rule ON lo <> '' AND CASE op
        WHEN 'exact' THEN mkb = lo
        WHEN 'prefix' THEN starts_with(mkb, lo)
        WHEN 'range' THEN lo <= mkb AND mkb < hi END),
members AS (SELECT DISTINCT pid AS id, report_id FROM chain JOIN code_groups USING (mkb)),
underlying AS (
    SELECT pid AS id, first(mkb ORDER BY code DESC, mkb DESC) AS underlying_mkb
    FROM chain WHERE mkb IS NOT NULL GROUP BY pid),
cause_cells AS (
    SELECT pid, code, mkb, entered_at,
           if(code = 1, disease, NULL) AS disease_1, if(code = 1, period_text, NULL) AS period_1,
           if(code = 1, mkb, NULL) AS mkb_1,
           if(code = 2, disease, NULL) AS disease_2, if(code = 2, period_text, NULL) AS period_2,
           if(code = 2, mkb, NULL) AS mkb_2,
           if(code = 3, disease, NULL) AS disease_3, if(code = 3, period_text, NULL) AS period_3,
           if(code = 3, mkb, NULL) AS mkb_3,
           if(code = 4, disease, NULL) AS disease_4, if(code = 4, period_text, NULL) AS period_4,
           if(code = 4, mkb, NULL) AS mkb_4,
           if(code = 5, disease, NULL) AS disease_5, if(code = 5, period_text, NULL) AS period_5,
           if(code = 5, mkb, NULL) AS mkb_5
    FROM causes),
homes AS (
    SELECT id,
           first(address_text ORDER BY first_day DESC, address_text DESC NULLS LAST)
               FILTER (kind = 0) AS address_registered,
           first(address_text ORDER BY first_day DESC, address_text DESC NULLS LAST)
               FILTER (kind = 1) AS address_actual
    FROM certs JOIN addresses USING (agent)
    WHERE death_day BETWEEN first_day AND last_day GROUP BY id),
served AS (
    SELECT c.id, r.clinic, count(*) AS registrations
    FROM certs c JOIN registrations r ON r.pid = c.agent
    WHERE r.serving AND r.begin_date < c.date_death
      AND coalesce(r.end_date::DATE BETWEEN c.death_day - 5 AND DATE '2024-12-16', true)
    GROUP BY ALL)
