SELECT *
FROM performance_review
QUALIFY row_number() OVER (PARTITION BY employee_id, review_date ORDER BY modified_date DESC, review_id DESC) = 1
    AND rating BETWEEN 1 AND 5
