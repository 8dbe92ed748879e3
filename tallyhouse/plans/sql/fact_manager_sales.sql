-- needs: fact_manager_sales_candidates
SELECT *
FROM fact_manager_sales_candidates
QUALIFY count(*) OVER (PARTITION BY manager_id, quota_date) = 1 AND length(rtrim(manager_name, ' ')) <= 50
