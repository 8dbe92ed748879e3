-- needs: fact_employee_training, dim_training
WITH enrolments AS (SELECT DISTINCT department_id, employee_id, training_id FROM fact_employee_training),
managers AS (SELECT department_id, count(DISTINCT manager_id) AS managers FROM fact_employee_training GROUP BY ALL)
SELECT
    enrolments.department_id,
    count(*) AS enrolments,
    sum(training_duration)::BIGINT AS total_duration,
    count(*) FILTER (dim_training.department_id <> enrolments.department_id) AS outside_courses,
    managers.managers
FROM enrolments
JOIN managers USING (department_id)
JOIN dim_training USING (training_id)
GROUP BY ALL
