-- needs: counted_reviews, attempts, employee_department_versions
WITH placed AS (
    SELECT
        review.*, department_id, department_name,
        EXISTS (
            FROM attempts
            WHERE attempts.employee_id = review.employee_id AND passed
                AND end_date >= review_date - INTERVAL 12 MONTH AND end_date < review_date
        ) AS trained,
        if(business_entity_id IS NULL, NULL, concat(first_name, ' ', last_name)) AS manager_name
    FROM counted_reviews AS review
    LEFT JOIN employee_department_versions AS stay
        ON stay.employee_id = review.employee_id AND review_date BETWEEN valid_from AND coalesce(valid_to, review_date)
    LEFT JOIN department USING (department_id)
    LEFT JOIN person ON business_entity_id = manager_id
),
members (breakdown, member_id, member_name, employee_id, rating) AS (
    SELECT 'department', department_id, department_name, employee_id, rating FROM placed
    UNION ALL SELECT 'manager', manager_id, manager_name, employee_id, rating FROM placed
    UNION ALL SELECT 'training', trained::BIGINT, if(trained, 'trained', 'untrained'), employee_id, rating FROM placed
)
SELECT
    breakdown, member_id, member_name,
    count(*) AS reviews,
    count(DISTINCT employee_id) AS employees,
    avg(rating) AS mean_rating,
    count(*) FILTER (rating <= 2) AS low_ratings,
    count(*) FILTER (rating >= 4) AS high_ratings
FROM members
GROUP BY ALL
