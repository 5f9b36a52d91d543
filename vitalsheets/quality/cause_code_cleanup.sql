WITH
-- include quality/clean_codes.sql
SELECT mkb, clean_mkb,
       CASE WHEN clean_mkb IS NULL THEN 'unusable' WHEN clean_mkb = mkb THEN 'ok' ELSE 'repaired'
       END AS verdict,
       cause_rows
FROM clean_codes
