-- needs: quota_attainment
WITH RECURSIVE missed AS (SELECT * FROM quota_attainment WHERE quota > 0 AND sales_total < quota),
streaks AS (
    SELECT period_start AS streak_start, *
    FROM missed
    WHERE (sales_person_id, period_start) NOT IN (SELECT (sales_person_id, period_end) FROM missed)
    UNION ALL
    SELECT streak_start, missed.*
    FROM streaks
    JOIN missed ON missed.sales_person_id = streaks.sales_person_id AND missed.period_start = streaks.period_end
)
SELECT
    sales_person_id, streak_start,
    max(period_end) AS streak_end,
    count(*) AS periods,
    sum(quota - sales_total) AS shortfall
FROM streaks
GROUP BY ALL
