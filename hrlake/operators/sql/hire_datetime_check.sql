-- Hire rows whose datetime is missing or not a real hire time.
SELECT id, datetime,
       CASE WHEN datetime IS NULL THEN 'missing' ELSE 'malformed' END AS problem
FROM hired_employees
WHERE datetime IS NULL OR try_strptime(datetime, '%Y-%m-%dT%H:%M:%SZ') IS NULL
