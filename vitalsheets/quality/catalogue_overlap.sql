WITH sized AS (
    SELECT id, report_id, count(*) OVER (PARTITION BY report_id) AS size
    FROM members SEMI JOIN deaths USING (id))
SELECT a.report_id AS report_a, b.report_id AS report_b, a.size AS certificates_a,
       b.size AS certificates_b, count(*) AS shared, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.id = b.id AND a.report_id < b.report_id
GROUP BY a.report_id, b.report_id, a.size, b.size
