-- Hire rows present more than once.
SELECT id, name, datetime, department_id, job_id, count(*) AS copies
FROM hired_employees GROUP BY ALL HAVING count(*) >= 2
