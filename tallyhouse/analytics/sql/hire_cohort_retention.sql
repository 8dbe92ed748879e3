-- needs: employee_department_versions
WITH year_ends AS (
    SELECT business_entity_id, year(hire_date) AS hire_year, unnest(range(year(hire_date), 2015)) AS report_year
    FROM employee
)
SELECT
    hire_year::INTEGER AS hire_year,
    report_year::INTEGER AS report_year,
    count(*) AS hired,
    count(employee_id) AS retained,
    count(employee_id) / count(*) AS retention
FROM year_ends
LEFT JOIN employee_department_versions
    ON employee_id = business_entity_id
    AND make_date(report_year, 12, 31) BETWEEN valid_from AND coalesce(valid_to, DATE '2014-12-31')
GROUP BY ALL
