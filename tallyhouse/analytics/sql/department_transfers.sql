-- needs: employee_department_versions
WITH stays AS (SELECT * FROM employee_department_versions JOIN department USING (department_id))
SELECT
    year(later.valid_from)::INTEGER AS transfer_year,
    earlier.group_name AS from_group,
    later.group_name AS to_group,
    count(*) AS transfers,
    count(DISTINCT later.employee_id) AS employees,
    avg(earlier.valid_to - earlier.valid_from + 1) AS mean_days_before
FROM stays AS earlier
JOIN stays AS later ON later.employee_id = earlier.employee_id AND later.version_no = earlier.version_no + 1
WHERE later.department_id <> earlier.department_id
GROUP BY ALL
