-- needs: dim_employee
SELECT
    grouping(department_id, gender, marital_status)::INTEGER AS rolled_up,
    department_id, gender, marital_status,
    count(*) AS assignments,
    count(DISTINCT employee_id) AS employees
FROM (
    SELECT * REPLACE (upper(rtrim(gender, ' ')) AS gender, upper(rtrim(marital_status, ' ')) AS marital_status)
    FROM dim_employee
)
GROUP BY CUBE (department_id, gender, marital_status)
HAVING count(*) > 0
