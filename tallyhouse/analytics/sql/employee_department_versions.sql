-- needs: assignments
WITH turning_days AS (
    SELECT employee_id, start_date AS day FROM assignments
    UNION SELECT employee_id, end_date + 1 FROM assignments WHERE end_date IS NOT NULL
),
winners AS (
    SELECT turning_days.employee_id, day, first(department_id ORDER BY start_date DESC, department_id DESC) AS winner
    FROM turning_days
    LEFT JOIN assignments
        ON assignments.employee_id = turning_days.employee_id AND day BETWEEN start_date AND coalesce(end_date, day)
    GROUP BY ALL
),
changes AS (
    SELECT * FROM winners QUALIFY winner IS DISTINCT FROM lag(winner) OVER (PARTITION BY employee_id ORDER BY day)
),
runs AS (SELECT *, lead(day) OVER (PARTITION BY employee_id ORDER BY day) - 1 AS valid_to FROM changes)
SELECT
    employee_id,
    (row_number() OVER (PARTITION BY employee_id ORDER BY day))::INTEGER AS version_no,
    winner AS department_id,
    day AS valid_from,
    valid_to
FROM runs
WHERE winner IS NOT NULL AND year(day) <= 9999
