-- needs: superiors
WITH tops AS (
    SELECT business_entity_id AS top_id, if(reports_to_id IS NULL, 'rooted', 'broken') AS status
    FROM employee
    WHERE reports_to_id IS NULL OR reports_to_id NOT IN (SELECT business_entity_id FROM employee)
)
SELECT
    employee_id,
    coalesce(max(status), 'cycle') AS status,
    max(top_id) AS top_id,
    if(count(top_id) > 0, count(*) - 1, NULL)::INTEGER AS depth
FROM superiors
LEFT JOIN tops ON top_id = superior_id
GROUP BY ALL
