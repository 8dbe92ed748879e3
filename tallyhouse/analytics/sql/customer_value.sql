-- needs: purchase_history
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY last_order_day) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_due) - 1) // count(*) OVER ())::INTEGER AS value_score
FROM purchase_history
