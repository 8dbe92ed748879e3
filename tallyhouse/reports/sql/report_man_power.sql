-- needs: fact_man_power
SELECT DISTINCT department_name, fact_man_power_id, job_title, manager_name, number_of_employees FROM fact_man_power
