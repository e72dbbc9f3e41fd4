-- Department ids listed under two or more distinct names.
SELECT id, count(DISTINCT department) + max(CASE WHEN department IS NULL THEN 1 ELSE 0 END) AS names,
       count(*) AS listings
FROM departments GROUP BY id
HAVING count(DISTINCT department) + max(CASE WHEN department IS NULL THEN 1 ELSE 0 END) >= 2
