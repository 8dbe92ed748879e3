WITH years (number) AS (
    SELECT unnest([2010, 2014])
    UNION SELECT year(quota_date) FROM sales_person_quota_history
    UNION SELECT year(order_date) FROM sales_order_header
),
days (day) AS (
    SELECT unnest(generate_series(make_date(min(number), 1, 1), make_date(max(number), 12, 31), INTERVAL 1 DAY))
    FROM years
)
SELECT
    day::DATE AS full_date_alternate_key,
    year(day)::INTEGER AS date_year,
    month(day)::INTEGER AS date_month,
    quarter(day)::INTEGER AS date_quarter,
    (dayofweek(day) + 1)::INTEGER AS day_of_week,
    (count(*) FILTER (dayofweek(day) = 0 OR dayofyear(day) = 1) OVER this_year)::INTEGER AS week_of_month,
    dayname(day) AS day_name,
    year(day) NOT BETWEEN 2010 AND 2014 AS added
FROM days
WINDOW this_year AS (PARTITION BY year(day) ORDER BY day)
