WITH placed AS (
    SELECT order_id, day, amount FROM ranked WHERE good_amount AND good_email
    QUALIFY row_num = max(row_num) OVER (PARTITION BY order_id)
)
SELECT date_trunc('month', placed.day)::DATE AS month, count(*) AS placed_orders,
       count(*) - count(kept.amount) AS cancelled_orders,
       count(*) FILTER (kept.amount <> placed.amount) AS repriced_orders,
       sum(placed.amount) AS placed_revenue, coalesce(sum(kept.amount), 0) AS final_revenue
FROM placed LEFT JOIN kept USING (order_id)
GROUP BY 1
