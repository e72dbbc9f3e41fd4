-- Each hire row with its parsed hire time, year and quarter.
SELECT id, datetime, ts AS hire_time, year(ts) AS year, quarter(ts) AS quarter
FROM (SELECT id, datetime, strptime(datetime, '%Y-%m-%dT%H:%M:%SZ') AS ts FROM hired_employees)
