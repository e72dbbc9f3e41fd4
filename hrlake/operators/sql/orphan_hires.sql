-- Hire rows whose department or job reference is missing, unmatched or unnamed.
WITH d AS (SELECT id, bool_or(department IS NOT NULL) AS named FROM departments GROUP BY id),
     j AS (SELECT id, bool_or(job IS NOT NULL) AS named FROM jobs GROUP BY id),
     flagged AS (
  SELECT h.id, h.department_id, h.job_id,
         CASE WHEN h.department_id IS NULL THEN 'missing' WHEN d.id IS NULL THEN 'orphan'
              WHEN NOT d.named THEN 'unnamed' END AS department_problem,
         CASE WHEN h.job_id IS NULL THEN 'missing' WHEN j.id IS NULL THEN 'orphan'
              WHEN NOT j.named THEN 'unnamed' END AS job_problem
  FROM hired_employees h
  LEFT JOIN d ON h.department_id = d.id
  LEFT JOIN j ON h.job_id = j.id)
SELECT * FROM flagged WHERE department_problem IS NOT NULL OR job_problem IS NOT NULL
