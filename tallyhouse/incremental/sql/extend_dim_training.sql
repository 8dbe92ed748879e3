-- needs: assignments
SELECT
    training_id,
    'Training ' || training_id AS training_name,
    department_id,
    department_name AS training_category,
    'Location ' || department_id AS training_location,
    (20 + department_id % 10)::INTEGER AS training_duration,
    batch_no
FROM (
    SELECT
        *,
        if(year(modified_date) < 2014, 1, 2) AS batch_no,
        row_number() OVER (ORDER BY batch_no, employee_id, department_id) AS training_id
    FROM assignments
)
WHERE coalesce(length(rtrim(department_name, ' ')), 0) <= 50
