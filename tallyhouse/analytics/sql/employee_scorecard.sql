-- needs: employee_department_versions, counted_reviews, attempts, quota_attainment
WITH card AS (
    SELECT employee_id, report_year::INTEGER AS report_year, arg_max(department_id, valid_from) AS department_id
    FROM employee_department_versions, range(2010, 2015) AS years (report_year)
    WHERE valid_from <= make_date(report_year, 12, 31) AND (valid_to IS NULL OR valid_to >= make_date(report_year, 1, 1))
    GROUP BY ALL
),
reviewed AS (
    SELECT employee_id, year(review_date) AS report_year, count(*) AS reviews, arg_max(rating, review_date) AS rating
    FROM counted_reviews
    GROUP BY ALL
),
trained AS (
    SELECT employee_id, year(end_date) AS report_year, count(DISTINCT course_key) AS courses
    FROM attempts
    WHERE passed
    GROUP BY ALL
),
sold AS (
    SELECT
        sales_person_id AS employee_id, year(period_start) AS report_year,
        sum(quota) AS quota, sum(sales_total) AS sales_total
    FROM quota_attainment
    WHERE attainment IS NOT NULL
    GROUP BY ALL
)
SELECT
    card.*, gender, marital_status,
    if(year(birth_date) <= report_year, report_year - year(birth_date), NULL)::INTEGER AS age,
    if(year(hire_date) <= report_year, report_year - year(hire_date), NULL)::INTEGER AS service_years,
    coalesce(reviews, 0) AS reviews,
    rating,
    coalesce(courses, 0) AS courses_passed,
    quota, sales_total
FROM card
JOIN employee ON business_entity_id = employee_id
LEFT JOIN reviewed USING (employee_id, report_year)
LEFT JOIN trained USING (employee_id, report_year)
LEFT JOIN sold USING (employee_id, report_year)
