-- Department names carried by two or more ids.
SELECT department, count(DISTINCT id) AS ids FROM departments
WHERE department IS NOT NULL GROUP BY department HAVING count(DISTINCT id) >= 2
