WITH typed AS (
    SELECT pid, code, lower(trim(period_text, ' ')) AS phrase,
           regexp_extract(phrase, '^[0-9]+([.,][0-9]+)?') AS amount,
           ltrim(phrase[length(amount) + 1:], ' ') AS unit
    FROM chain),
durations AS (
    SELECT pid, code, try_cast(replace(amount, ',', '.') AS DECIMAL(28, 12)) * CASE
               WHEN unit ^@ 'мин' THEN 1 WHEN unit ^@ 'ч' THEN 60
               WHEN unit ^@ 'сут' OR unit ^@ 'д' THEN 1440 WHEN unit ^@ 'нед' THEN 10080
               WHEN unit ^@ 'мес' THEN 43200 WHEN unit ^@ 'г' OR unit ^@ 'л' THEN 525600 END AS length
    FROM typed),
longest AS (
    SELECT pid, max(length) FILTER (code = 1) AS a, max(length) FILTER (code = 2) AS b,
           max(length) FILTER (code = 3) AS c
    FROM durations GROUP BY pid)
SELECT pid, a::TEXT::DOUBLE AS minutes_1, b::TEXT::DOUBLE AS minutes_2, c::TEXT::DOUBLE AS minutes_3,
       coalesce(a > b OR a > c OR b > c, false) AS out_of_order
FROM longest
