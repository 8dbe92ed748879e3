-- needs: dim_job_role_candidates
SELECT * FROM dim_job_role_candidates WHERE coalesce(length(rtrim(job_title, ' ')), 0) <= 50
