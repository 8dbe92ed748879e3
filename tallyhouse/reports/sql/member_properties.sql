-- needs: report_man_power
WITH members AS (
    SELECT
        fact_man_power_id,
        unnest(['Department Name', 'Fact Man Power ID', 'Job Title', 'Manager Name', 'Number Of Employees'])
            AS attribute,
        unnest([department_name, fact_man_power_id::VARCHAR, job_title, manager_name, number_of_employees::VARCHAR])
            AS member_caption
    FROM report_man_power
)
SELECT *, '[Fact Man Power].[' || attribute || '].&[' || replace(member_caption, ']', ']]') || ']' AS member_unique_name
FROM members
