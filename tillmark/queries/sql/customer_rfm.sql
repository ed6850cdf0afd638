WITH profiles AS (
    SELECT customer_email, (max(max(day)) OVER () - max(day))::INT AS recency_days,
           count(*) AS total_orders, round(sum(amount), 2) AS total_revenue
    FROM dated GROUP BY customer_email
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ())::INT
           AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_revenue) - 1) // count(*) OVER ())::INT AS money_score
FROM profiles
