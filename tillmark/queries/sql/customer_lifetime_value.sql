SELECT customer_email, count(*) AS total_orders, sum(amount) AS total_revenue,
       avg(amount) AS average_order, min(day) AS first_date, max(day) AS last_date,
       count(DISTINCT day) AS active_days
FROM kept
GROUP BY customer_email
