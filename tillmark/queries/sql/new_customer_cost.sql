WITH days AS (
    SELECT day AS date,
           count(DISTINCT customer_email) FILTER (is_new) AS new_customers,
           count(DISTINCT customer_email) FILTER (NOT is_new) AS returning_customers,
           coalesce(sum(amount) FILTER (is_new), 0) AS new_revenue,
           coalesce(sum(amount) FILTER (NOT is_new), 0) AS returning_revenue
    FROM (SELECT *, day = min(day) OVER (PARTITION BY customer_email) AS is_new FROM dated)
    GROUP BY day
)
SELECT days.*, total_spend, total_spend / nullif(new_customers, 0) AS cost_per_new_customer
FROM days LEFT JOIN spend USING (date)
