-- needs: assignments
SELECT department_id, title_key, count(*) AS employee_count, count(*) FILTER (end_date IS NULL) AS open_count
FROM assignments
GROUP BY ALL
