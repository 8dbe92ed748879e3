WITH periods AS (
    SELECT
        business_entity_id, start_date,
        coalesce(end_date, DATE '20000-01-01') AS last_day,
        count(*) AS copies,
        row_number() OVER (ORDER BY business_entity_id, department_id, start_date, end_date) AS period_no
    FROM employee_department_history
    GROUP BY business_entity_id, department_id, start_date, end_date
),
forward AS (SELECT * FROM periods WHERE start_date <= last_day),
pairs AS (
    SELECT business_entity_id, count(*) AS overlapping_pairs
    FROM forward AS one
    JOIN forward AS other USING (business_entity_id)
    WHERE one.period_no < other.period_no AND one.start_date <= other.last_day AND other.start_date <= one.last_day
    GROUP BY ALL
),
holes AS (
    SELECT business_entity_id, count(*) AS gaps
    FROM (
        SELECT business_entity_id
        FROM forward AS one
        JOIN forward AS other USING (business_entity_id)
        WHERE other.last_day > one.last_day
        GROUP BY business_entity_id, one.last_day
        HAVING min(other.start_date) > one.last_day + 1
    )
    GROUP BY ALL
)
SELECT *
FROM (
    SELECT
        business_entity_id,
        sum(copies - 1)::BIGINT AS repeated_rows,
        count(*) FILTER (last_day < start_date) AS reversed_periods,
        coalesce(max(overlapping_pairs), 0) AS overlapping_pairs,
        coalesce(max(gaps), 0) AS gaps
    FROM periods
    LEFT JOIN pairs USING (business_entity_id)
    LEFT JOIN holes USING (business_entity_id)
    GROUP BY ALL
)
WHERE repeated_rows + reversed_periods + overlapping_pairs + gaps > 0
