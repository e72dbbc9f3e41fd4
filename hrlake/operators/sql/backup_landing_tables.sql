-- One snapshot per landing table, named with today's UTC date.
SELECT 'departments' AS table_name, 'departments-' || strftime(current_date, '%Y-%m-%d') AS snapshot,
       count(*) AS row_count, 2 AS column_count FROM departments
UNION ALL SELECT 'jobs', 'jobs-' || strftime(current_date, '%Y-%m-%d'), count(*), 2 FROM jobs
UNION ALL SELECT 'hired_employees', 'hired_employees-' || strftime(current_date, '%Y-%m-%d'), count(*), 5 FROM hired_employees
