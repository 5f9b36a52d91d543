-- Each typed code with its number of rows and its clean form, if it has one.
stripped_codes AS (
    SELECT mkb, count(*) AS cause_rows,
           rtrim(translate(upper(replace(mkb, ' ', '')), 'АВСЕНКМОРТХ,', 'ABCEHKMOPTX.'), '+*') AS bare,
           if(regexp_full_match(bare, '[A-Z][0-9]{3,4}'), bare[:3] || '.' || bare[4:], bare) AS dotted
    FROM causes WHERE mkb IS NOT NULL GROUP BY mkb),
clean_codes AS (
    SELECT mkb, cause_rows,
           if(regexp_full_match(dotted, '[A-Z][0-9][0-9A-Z](\.[0-9][0-9]?)?'), dotted, NULL) AS clean_mkb
    FROM stripped_codes)
