-- De-duplicated hires with department id and name (department report base).
SELECT DISTINCT h.id AS hire_id, strptime(h.datetime, '%Y-%m-%dT%H:%M:%SZ') AS hire_date,
       d.id AS dept_id, d.department
FROM hired_employees h
JOIN departments d ON h.department_id = d.id
WHERE d.department IS NOT NULL
