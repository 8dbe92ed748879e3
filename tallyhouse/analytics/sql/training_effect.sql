-- needs: counted_reviews, attempts
WITH pairs AS (
    SELECT
        review_id, employee_id, review_date, rating,
        lead(review_date) OVER in_order AS later_date,
        lead(rating) OVER in_order AS later_rating
    FROM counted_reviews
    WINDOW in_order AS (PARTITION BY employee_id ORDER BY review_date)
    QUALIFY later_date IS NOT NULL
),
trained AS (
    SELECT DISTINCT pairs.*, course_key
    FROM pairs
    JOIN attempts USING (employee_id)
    WHERE passed AND review_date <= end_date AND end_date < later_date
),
controls AS (
    SELECT rating, year(later_date) AS later_year, avg(later_rating) AS expected
    FROM pairs ANTI JOIN trained USING (review_id)
    GROUP BY ALL
)
SELECT
    course_key,
    count(*) AS review_pairs,
    avg(rating) AS mean_before,
    avg(later_rating) AS mean_after,
    avg(expected) AS expected_after,
    mean_after / expected_after AS lift
FROM trained
JOIN controls USING (rating)
WHERE later_year = year(later_date)
GROUP BY course_key
