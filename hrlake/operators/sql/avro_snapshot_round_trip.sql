-- Snapshot round trip returns the departments rows.
SELECT id, department FROM departments
