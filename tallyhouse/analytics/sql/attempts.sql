SELECT
    employee_id, start_date, end_date,
    lower(rtrim(course, ' ')) AS course_key,
    coalesce(lower(rtrim(result, ' ')) = 'passed' AND end_date >= start_date, false) AS passed
FROM training_attendance
