-- needs: assignments
SELECT
    training_id,
    'Training ' || training_id AS training_name,
    department_id,
    department_name AS training_category,
    'Location ' || department_id AS training_location,
    (20 + department_id % 10)::INTEGER AS training_duration
FROM (SELECT *, row_number() OVER (ORDER BY employee_id, department_id) AS training_id FROM assignments)
