-- needs: employee_department_versions
SELECT
    department_id, month_start,
    count(*) FILTER (last_day(month_start) BETWEEN valid_from AND coalesce(valid_to, last_day(month_start)))
        AS headcount,
    count(*) FILTER (valid_from BETWEEN month_start AND last_day(month_start)) AS joiners,
    count(*) FILTER (valid_to + 1 BETWEEN month_start AND last_day(month_start)) AS leavers
FROM (
    SELECT department_id, unnest(range(DATE '2010-01-01', DATE '2015-01-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM department
)
LEFT JOIN employee_department_versions USING (department_id)
GROUP BY ALL
