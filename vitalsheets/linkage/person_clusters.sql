WITH RECURSIVE named AS (
    SELECT id, prev_id, agent, c_num_char, birth_day, death_day,
           nullif(replace(lower(trim(surname, ' ')), 'ё', 'е'), '') AS family,
           nullif(replace(lower(trim(firstname, ' ')), 'ё', 'е'), '') AS given
    FROM certs WHERE agent IS NOT NULL AND birthdate IS NOT NULL AND date_death IS NOT NULL),
links AS (
    SELECT DISTINCT a.agent AS one, b.agent AS other FROM named a JOIN named b USING (birth_day, death_day)
    WHERE a.prev_id = b.id OR b.prev_id = a.id OR a.c_num_char = b.c_num_char
       OR (a.family = b.family AND a.given = b.given)),
reach AS (
    SELECT agent, agent AS reached FROM named
    UNION SELECT agent, other FROM reach JOIN links ON one = reached)
SELECT agent, min(reached) AS cluster_id, count(DISTINCT reached) AS cluster_size FROM reach GROUP BY agent
