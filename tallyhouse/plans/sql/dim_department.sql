-- needs: dim_department_candidates
SELECT * FROM dim_department_candidates WHERE coalesce(length(rtrim(department_name, ' ')), 0) <= 50
