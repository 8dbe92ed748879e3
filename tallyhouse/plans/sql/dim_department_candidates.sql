-- needs: assignments
SELECT department_id, department_name, count(*) AS number_of_employees FROM assignments GROUP BY ALL
