-- needs: dim_manager_candidates
SELECT *
FROM dim_manager_candidates
QUALIFY count(*) OVER (PARTITION BY manager_id, department_id) = 1
    AND length(rtrim(manager_name, ' ')) <= 100
    AND length(rtrim(manager_job_title, ' ')) <= 50
