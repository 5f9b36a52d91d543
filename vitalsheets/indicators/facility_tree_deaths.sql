WITH RECURSIVE trees AS (
    SELECT id AS top, id AS member FROM facility
    UNION SELECT top, id FROM trees JOIN facility ON parent_id = member)
SELECT top AS lpu, count(DISTINCT member)::INT AS facilities,
       count(id) FILTER (member = top) AS own_deaths, count(id) AS tree_deaths,
       count(id) FILTER (in_hospital) AS tree_hospital_deaths
FROM trees LEFT JOIN deaths d
    ON d.lpu = member AND death_day BETWEEN DATE '2024-01-01' AND DATE '2024-11-30'
GROUP BY top
