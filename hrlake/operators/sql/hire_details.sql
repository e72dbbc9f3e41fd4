-- De-duplicated hires with department and job names (quarterly report base).
SELECT DISTINCT h.id AS employee_id, h.name,
       strptime(h.datetime, '%Y-%m-%dT%H:%M:%SZ') AS hire_date, d.department, j.job
FROM hired_employees h
JOIN departments d ON h.department_id = d.id
LEFT JOIN jobs j ON h.job_id = j.id
WHERE d.department IS NOT NULL
