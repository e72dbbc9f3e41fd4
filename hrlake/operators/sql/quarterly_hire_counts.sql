-- Base hires per department, job and quarter of 2021.
WITH base AS (
  SELECT DISTINCT h.id AS employee_id, h.name,
         strptime(h.datetime, '%Y-%m-%dT%H:%M:%SZ') AS hire_date, d.department, j.job
  FROM hired_employees h
  JOIN departments d ON h.department_id = d.id
  LEFT JOIN jobs j ON h.job_id = j.id
  WHERE d.department IS NOT NULL
)
SELECT department, job, year(hire_date) AS year, quarter(hire_date) AS quarter,
       count(employee_id) AS new_hire_count
FROM base WHERE year(hire_date) = 2021
GROUP BY ALL
