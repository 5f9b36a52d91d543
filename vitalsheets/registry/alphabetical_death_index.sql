-- 'ё' is read as 'е' followed by the greatest code point, which places it after every 'е'.
SELECT row_number() OVER (ORDER BY
           replace(nullif(lower(trim(surname, ' ')), ''), 'ё', 'е' || chr(1114111)) NULLS LAST,
           replace(nullif(lower(trim(firstname, ' ')), ''), 'ё', 'е' || chr(1114111)) NULLS LAST,
           replace(nullif(lower(trim(lastname, ' ')), ''), 'ё', 'е' || chr(1114111)) NULLS LAST,
           id) AS row_no,
       id AS cert_id, surname, firstname, lastname
FROM deaths
