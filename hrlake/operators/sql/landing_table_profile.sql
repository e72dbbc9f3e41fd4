-- Rows, NULLs and distinct values of every landing-table column.
SELECT 'departments' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) - count(id) AS null_count, count(DISTINCT id) AS distinct_values FROM departments
UNION ALL SELECT 'departments', 'department', count(*), count(*) - count(department), count(DISTINCT department) FROM departments
UNION ALL SELECT 'jobs', 'id', count(*), count(*) - count(id), count(DISTINCT id) FROM jobs
UNION ALL SELECT 'jobs', 'job', count(*), count(*) - count(job), count(DISTINCT job) FROM jobs
UNION ALL SELECT 'hired_employees', 'id', count(*), count(*) - count(id), count(DISTINCT id) FROM hired_employees
UNION ALL SELECT 'hired_employees', 'name', count(*), count(*) - count(name), count(DISTINCT name) FROM hired_employees
UNION ALL SELECT 'hired_employees', 'datetime', count(*), count(*) - count(datetime), count(DISTINCT datetime) FROM hired_employees
UNION ALL SELECT 'hired_employees', 'department_id', count(*), count(*) - count(department_id), count(DISTINCT department_id) FROM hired_employees
UNION ALL SELECT 'hired_employees', 'job_id', count(*), count(*) - count(job_id), count(DISTINCT job_id) FROM hired_employees
