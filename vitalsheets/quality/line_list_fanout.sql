WITH factors AS (
    SELECT id AS cert_id,
           greatest(1, (SELECT count(DISTINCT [dir_place]) FROM places WHERE pid = d.id))::INT AS places,
           greatest(1, (SELECT count(*) FROM served WHERE id = d.id))::INT AS clinics,
           greatest(1, (SELECT count(*) FROM outcomes WHERE agent = d.agent))::INT AS outcome_facilities
    FROM deaths d)
SELECT *, places::BIGINT * clinics * outcome_facilities AS list_rows FROM factors WHERE list_rows > 1
