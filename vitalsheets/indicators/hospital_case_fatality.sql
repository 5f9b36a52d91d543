WITH hospitals AS (
    SELECT report_id, year(date_out)::INT AS stay_year, lpu, fullname AS facility, count(*) AS stays,
           count(*) FILTER (fatal) AS fatal_stays
    FROM stays JOIN code_groups USING (mkb) LEFT JOIN facilities f ON f.id = lpu
    WHERE lpu IS NOT NULL AND hosp_result IS NOT NULL AND date_out IS NOT NULL GROUP BY ALL)
SELECT *, fatal_stays / stays AS fatality,
       (SELECT sum(fatal_stays) / sum(stays) FROM hospitals peer
        WHERE peer.report_id = h.report_id AND peer.stay_year = h.stay_year AND peer.lpu <> h.lpu
       ) AS peer_fatality
FROM hospitals h
