-- needs: fact_employee_training
SELECT
    employee_id, department_id, job_title,
    CASE
        WHEN employee_id NOT IN (SELECT training_id FROM dim_training) THEN 'no_course'
        WHEN department_id NOT IN (SELECT department_id FROM dim_department) THEN 'no_department'
        WHEN department_id NOT IN (SELECT department_id FROM dim_manager) THEN 'no_manager'
        ELSE 'rejected'
    END AS reason
FROM dim_employee
ANTI JOIN fact_employee_training USING (employee_id, department_id)
