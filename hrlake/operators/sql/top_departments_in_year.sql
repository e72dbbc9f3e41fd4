-- The ten department ids with the most base hires in 2021.
WITH base AS (
  SELECT DISTINCT h.id AS hire_id, strptime(h.datetime, '%Y-%m-%dT%H:%M:%SZ') AS hire_date,
         d.id AS dept_id, d.department
  FROM hired_employees h JOIN departments d ON h.department_id = d.id
  WHERE d.department IS NOT NULL
),
counts AS (SELECT dept_id, count(*) AS hires FROM base WHERE year(hire_date) = 2021 GROUP BY 1)
SELECT row_number() OVER (ORDER BY hires DESC, dept_id) AS rank, dept_id, hires
FROM counts ORDER BY hires DESC, dept_id LIMIT 10
