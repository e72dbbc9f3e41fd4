-- Distinct (hire id, hire time) per department id and year.
WITH base AS (
  SELECT DISTINCT h.id AS hire_id, strptime(h.datetime, '%Y-%m-%dT%H:%M:%SZ') AS hire_date,
         d.id AS dept_id, d.department
  FROM hired_employees h JOIN departments d ON h.department_id = d.id
  WHERE d.department IS NOT NULL
)
SELECT dept_id, year(hire_date) AS year, count(DISTINCT (hire_id, hire_date)) AS hires
FROM base WHERE hire_date IS NOT NULL GROUP BY 1, 2
