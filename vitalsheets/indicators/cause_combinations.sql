WITH items AS (
    SELECT DISTINCT id, mkb[:3] AS category FROM deaths JOIN causes ON pid = id
    WHERE code BETWEEN 1 AND 5 AND regexp_matches(mkb, '^[A-Z][0-9][0-9]')),
shares AS (
    SELECT *, count(DISTINCT id) OVER () AS n, count(*) OVER (PARTITION BY category) / n AS share
    FROM items),
found AS (
    SELECT a.category || '+' || b.category AS categories, 2 AS set_size, a.n, a.share * b.share AS chance
    FROM shares a JOIN shares b ON b.id = a.id AND a.category < b.category
    UNION ALL
    SELECT concat_ws('+', a.category, b.category, c.category), 3, a.n, a.share * b.share * c.share
    FROM shares a JOIN shares b ON b.id = a.id AND a.category < b.category
    JOIN shares c ON c.id = a.id AND b.category < c.category)
SELECT categories, set_size, count(*) AS certificates, count(*) / n / chance AS lift
FROM found GROUP BY categories, set_size, n, chance HAVING count(*) >= 3 AND count(*) * 1000 >= n
