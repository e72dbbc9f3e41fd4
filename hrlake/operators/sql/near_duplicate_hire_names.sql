-- Ids whose name is spelled in several ways with one normal form.
WITH pairs AS (SELECT DISTINCT id, name FROM hired_employees WHERE name IS NOT NULL),
     forms AS (SELECT id, name,
                      lower(regexp_replace(regexp_replace(nfc_normalize(name), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS normalized_name
               FROM pairs)
SELECT id, normalized_name, count(*) AS spellings FROM forms GROUP BY 1, 2 HAVING count(*) >= 2
