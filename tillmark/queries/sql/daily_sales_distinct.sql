SELECT day AS date, sum(amount) AS total_revenue, count(DISTINCT order_id) AS total_orders
FROM kept
GROUP BY day
