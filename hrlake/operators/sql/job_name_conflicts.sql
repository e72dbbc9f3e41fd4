-- Job ids listed under two or more distinct titles.
SELECT id, count(DISTINCT job) + max(CASE WHEN job IS NULL THEN 1 ELSE 0 END) AS titles,
       count(*) AS listings
FROM jobs GROUP BY id
HAVING count(DISTINCT job) + max(CASE WHEN job IS NULL THEN 1 ELSE 0 END) >= 2
