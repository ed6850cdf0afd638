SELECT order_id, min(order_id) OVER purchase AS original_order_id, customer_email, day AS date,
       amount, count(*) OVER purchase AS group_size
FROM dated
WINDOW purchase AS (PARTITION BY customer_email, day, amount)
QUALIFY order_id <> original_order_id
