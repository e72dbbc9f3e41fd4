-- Ids hired at two or more distinct times.
SELECT id, count(DISTINCT t) AS hires, min(t) AS first_hire, max(t) AS last_hire
FROM (SELECT id, strptime(datetime, '%Y-%m-%dT%H:%M:%SZ') AS t FROM hired_employees WHERE datetime IS NOT NULL)
GROUP BY id HAVING count(DISTINCT t) >= 2
