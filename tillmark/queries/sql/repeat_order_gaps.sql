SELECT order_id, customer_email, day AS date, row_number() OVER history AS order_number,
       (day - lag(day) OVER history)::INT AS days_since_previous,
       sum(amount) OVER history AS running_revenue
FROM dated
WINDOW history AS (PARTITION BY customer_email ORDER BY day, order_id)
