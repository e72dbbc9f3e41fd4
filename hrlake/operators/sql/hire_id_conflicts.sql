-- Employee ids with more than one distinct hire row.
WITH rows AS (SELECT DISTINCT id, name, datetime, department_id, job_id FROM hired_employees)
SELECT id, count(*) AS variants,
       count(DISTINCT name) + max(CASE WHEN name IS NULL THEN 1 ELSE 0 END) AS names,
       count(DISTINCT datetime) + max(CASE WHEN datetime IS NULL THEN 1 ELSE 0 END) AS datetimes
FROM rows GROUP BY id HAVING count(*) >= 2
