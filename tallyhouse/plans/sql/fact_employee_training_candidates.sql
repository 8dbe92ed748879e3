-- needs: dim_employee, dim_training, dim_department, dim_manager
SELECT
    training_id, training_name, department_id, dim_department.department_name, manager_id,
    training_category, training_duration, training_location, employee_id
FROM dim_employee
JOIN dim_department USING (department_id)
JOIN dim_manager USING (department_id)
JOIN (SELECT * EXCLUDE (department_id) FROM dim_training) ON training_id = employee_id
