-- The week number goes up on every Sunday after 1 January.
SELECT
    day::DATE AS full_date_alternate_key,
    year(day)::INTEGER AS date_year,
    month(day)::INTEGER AS date_month,
    quarter(day)::INTEGER AS date_quarter,
    (dayofweek(day) + 1)::INTEGER AS day_of_week,
    (count(*) FILTER (dayofweek(day) = 0 OR dayofyear(day) = 1) OVER this_year)::INTEGER AS week_of_month,
    dayname(day) AS day_name
FROM generate_series(DATE '2010-01-01', DATE '2014-12-31', INTERVAL 1 DAY) AS days (day)
WINDOW this_year AS (PARTITION BY year(day) ORDER BY day)
