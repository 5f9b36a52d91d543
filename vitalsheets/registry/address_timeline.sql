WITH turns AS (
    SELECT agent, kind, first_day AS day FROM addresses
    UNION SELECT agent, kind, last_day + 1 FROM addresses WHERE isfinite(last_day)),
pieces AS (
    SELECT *, lead(day) OVER (PARTITION BY agent, kind ORDER BY day) - 1 AS until,
           (SELECT first(address_text ORDER BY first_day DESC, address_text DESC NULLS LAST)
            FROM addresses a
            WHERE a.agent = t.agent AND a.kind = t.kind AND t.day BETWEEN first_day AND last_day
           ) AS address_text
    FROM turns t),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY agent, kind ORDER BY day)
              - row_number() OVER (PARTITION BY agent, kind, address_text ORDER BY day) AS run
    FROM pieces)
SELECT agent, kind, row_number() OVER (PARTITION BY agent, kind ORDER BY min(day))::INT AS spell_no,
       if(isfinite(min(day)), min(day), NULL) AS valid_from, last(until ORDER BY day) AS valid_to,
       address_text
FROM runs WHERE address_text IS NOT NULL GROUP BY agent, kind, address_text, run
