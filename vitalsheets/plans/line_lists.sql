-- The rows of every sheet. Needs `period`, `sheets` and the codes of each report, `report_codes`.
listed_causes AS (
    SELECT report_id, cause_cells.*
    FROM cause_cells JOIN (
        SELECT DISTINCT pid, report_id FROM chain JOIN report_codes USING (mkb) WHERE NOT only_itself
    ) USING (pid)
    UNION ALL
    SELECT report_id, cause_cells.*
    FROM cause_cells JOIN report_codes USING (mkb)
    WHERE only_itself AND pid IN (SELECT pid FROM chain)),
-- include plans/lines_of_causes.sql
