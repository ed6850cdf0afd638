WITH loaded AS (SELECT 1 AS load_no, * FROM kept UNION ALL SELECT 2, * FROM merged),
customers AS (
    SELECT customer_email, min(load_no) AS first_load,
           row_number() OVER (ORDER BY first_load, customer_email) AS customer_key
    FROM loaded GROUP BY customer_email
)
SELECT load_no, customer_email, customer_key, count(order_id) AS total_orders,
       coalesce(sum(amount), 0) AS total_revenue
FROM customers JOIN (VALUES (1), (2)) AS loads(load_no) ON first_load <= load_no
LEFT JOIN loaded USING (load_no, customer_email)
GROUP BY ALL
