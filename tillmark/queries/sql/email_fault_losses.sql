SELECT date_trunc('month', day)::DATE AS month,
       CASE WHEN coalesce(customer_email, '') = '' THEN 'missing'
            WHEN regexp_matches(customer_email, '＠| at ') THEN 'misspelt_at'
            ELSE 'no_at' END AS fault,
       count(*) AS lost_orders, sum(amount) AS lost_revenue,
       count(*) FILTER (order_id IN (SELECT order_id FROM raw_versions WHERE good_email))
           AS repairable_orders
FROM ranked
WHERE row_num = 1 AND good_amount AND NOT good_email
GROUP BY 1, 2
