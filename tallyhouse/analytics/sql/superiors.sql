-- Every employee with themself and with each known employee whom their reporting line reaches.
WITH RECURSIVE reached (employee_id, superior_id) AS (
    SELECT business_entity_id, business_entity_id FROM employee
    UNION
    SELECT employee_id, above.business_entity_id
    FROM reached
    JOIN employee AS below ON below.business_entity_id = superior_id
    JOIN employee AS above ON above.business_entity_id = below.reports_to_id
)
SELECT * FROM reached
