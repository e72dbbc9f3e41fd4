-- Base hires per department split into 2021, other years and undated.
WITH base AS (
  SELECT DISTINCT h.id AS hire_id, strptime(h.datetime, '%Y-%m-%dT%H:%M:%SZ') AS hire_date,
         d.id AS dept_id, d.department
  FROM hired_employees h JOIN departments d ON h.department_id = d.id
  WHERE d.department IS NOT NULL
)
SELECT dept_id, department, count(*) AS total_hires,
       count(*) FILTER (WHERE year(hire_date) = 2021) AS in_year,
       count(*) FILTER (WHERE year(hire_date) <> 2021) AS other_years,
       count(*) FILTER (WHERE hire_date IS NULL) AS undated
FROM base GROUP BY 1, 2
