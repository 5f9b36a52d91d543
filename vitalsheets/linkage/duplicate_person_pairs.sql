-- The edit distance here counts bytes, so each pair's characters are first mapped to single bytes.
WITH named AS (
    SELECT id, agent, birth_day, death_day,
           replace(lower(trim(surname, ' ')), 'ё', 'е') AS family,
           replace(lower(trim(firstname, ' ')), 'ё', 'е') AS given
    FROM deaths WHERE family <> '' AND given <> ''),
candidates AS (
    SELECT a.id AS cert_a, b.id AS cert_b, a.family AS one, b.family AS other,
           array_to_string(list_distinct(split(a.family || b.family, '')), '') AS characters,
           array_to_string([chr(n::INT) FOR n IN range(1, 128)], '') AS bytes
    FROM named a JOIN named b USING (birth_day, death_day, given)
    WHERE a.id < b.id AND a.agent <> b.agent)
SELECT cert_a, cert_b,
       levenshtein(translate(one, characters, bytes), translate(other, characters, bytes))::INT AS surname_edits
FROM candidates WHERE surname_edits <= 2
