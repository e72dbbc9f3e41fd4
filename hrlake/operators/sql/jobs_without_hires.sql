-- Job listings no hire refers to.
SELECT DISTINCT id, job FROM jobs j
WHERE NOT EXISTS (SELECT 1 FROM hired_employees h WHERE h.job_id = j.id)
