-- needs: superiors
WITH sales AS (SELECT sales_person_id AS employee_id, sum(total_due) AS sold FROM sales_order_header GROUP BY ALL)
SELECT
    superior_id AS manager_id,
    count(*) FILTER (employee_id <> superior_id AND below.reports_to_id = superior_id) AS direct_reports,
    count(*) FILTER (employee_id <> superior_id) AS subordinates,
    coalesce(sum(sold) FILTER (employee_id = superior_id), 0) AS own_sales,
    coalesce(sum(sold) FILTER (employee_id <> superior_id), 0) AS team_sales
FROM superiors
JOIN employee AS above ON above.business_entity_id = superior_id
JOIN employee AS below ON below.business_entity_id = employee_id
LEFT JOIN sales USING (employee_id)
WHERE contains(lower(above.job_title), 'manager')
GROUP BY ALL
