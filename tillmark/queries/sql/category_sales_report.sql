WITH priced AS (
    SELECT order_id, coalesce(nullif(lower(trim(product_category, ' ')), ''), 'unknown') AS category,
           amount / sum(amount) OVER (PARTITION BY order_id) AS share
    FROM (SELECT DISTINCT * FROM order_lines) WHERE isfinite(amount) AND amount > 0
)
SELECT day AS date, coalesce(category, 'unknown') AS product_category,
       sum(amount * coalesce(share, 1)) AS revenue, count(DISTINCT order_id) AS total_orders,
       revenue / sum(revenue) OVER (PARTITION BY day) AS revenue_share
FROM kept LEFT JOIN priced USING (order_id)
GROUP BY 1, 2
