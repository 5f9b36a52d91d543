WITH RECURSIVE walks AS (
    SELECT id, id AS root_id, 0 AS hops FROM cert
    WHERE prev_id IS NULL OR prev_id = id OR prev_id NOT IN (SELECT id FROM cert)
    UNION ALL
    SELECT c.id, root_id, hops + 1 FROM walks w JOIN cert c ON c.prev_id = w.id AND c.id <> w.id)
SELECT id AS cert_id, root_id, hops, root_id IS NULL AS looped FROM cert LEFT JOIN walks USING (id)
