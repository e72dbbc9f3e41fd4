-- Department normal forms carried by several byte-distinct names.
WITH pairs AS (SELECT DISTINCT id, department FROM departments WHERE department IS NOT NULL),
     forms AS (SELECT id, department,
                      lower(regexp_replace(regexp_replace(nfc_normalize(department), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS normalized_name
               FROM pairs)
SELECT normalized_name, count(DISTINCT department) AS spellings, count(DISTINCT id) AS ids
FROM forms GROUP BY 1 HAVING count(DISTINCT department) >= 2
