-- Exported and re-read hire rows equal the table.
SELECT id, name, datetime, department_id, job_id FROM hired_employees
