SELECT day AS date, count(*) AS raw_rows, count(DISTINCT order_id) AS raw_orders,
       count(*) FILTER (row_num = 1 AND good_amount AND good_email) AS total_orders,
       coalesce(sum(amount) FILTER (row_num = 1 AND good_amount AND good_email), 0) AS total_revenue
FROM ranked
GROUP BY day
