-- needs: fact_employee_training
SELECT DISTINCT department_name, training_category, training_duration, training_id, training_location, training_name
FROM fact_employee_training
