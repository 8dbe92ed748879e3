-- needs: dim_sales_candidates
SELECT *
FROM dim_sales_candidates
WHERE quota_date IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY sales_person_id, quota_date) = 1
