-- needs: attempts
WITH learner AS (
    SELECT
        employee_id, course_key,
        min(start_date) AS first_start,
        count(DISTINCT start_date) AS starts,
        min(start_date) FILTER (passed) AS first_success,
        min(end_date) FILTER (passed) AS passed_on
    FROM attempts
    GROUP BY ALL
)
SELECT
    course_key,
    year(first_start)::INTEGER AS start_year,
    count(*) AS learners,
    sum(starts)::BIGINT AS attempts,
    count(*) FILTER (first_success = first_start) AS passed_first,
    count(first_success) AS passed_ever,
    median(passed_on - first_start)::DOUBLE AS median_days_to_pass
FROM learner
GROUP BY ALL
