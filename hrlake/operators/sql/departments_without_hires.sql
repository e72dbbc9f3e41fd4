-- Department listings no hire refers to.
SELECT DISTINCT id, department FROM departments d
WHERE NOT EXISTS (SELECT 1 FROM hired_employees h WHERE h.department_id = d.id)
