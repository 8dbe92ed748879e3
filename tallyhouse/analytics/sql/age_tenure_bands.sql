-- needs: employee_department_versions
WITH bands AS (
    SELECT
        group_name,
        if(year(birth_date) <= 2014, (2014 - year(birth_date)) // 10 * 10, NULL)::INTEGER AS age_band,
        if(year(hire_date) <= 2014, (2014 - year(hire_date)) // 5 * 5, NULL)::INTEGER AS tenure_band,
        count(*) AS employees
    FROM employee_department_versions
    JOIN employee ON business_entity_id = employee_id
    JOIN department USING (department_id)
    WHERE DATE '2014-12-31' BETWEEN valid_from AND coalesce(valid_to, DATE '2014-12-31')
    GROUP BY ALL
)
SELECT *, employees / sum(employees) OVER (PARTITION BY group_name) AS share FROM bands
