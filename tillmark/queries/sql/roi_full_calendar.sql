WITH calendar AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM (SELECT date FROM sales UNION SELECT date FROM spend)
),
filled AS (
    SELECT calendar.date,
           CASE WHEN sales.date IS NULL AND spend.date IS NULL THEN 'neither'
                WHEN sales.date IS NULL THEN 'marketing_only'
                WHEN spend.date IS NULL THEN 'sales_only' ELSE 'both' END AS coverage,
           coalesce(total_orders, 0) AS total_orders, coalesce(total_revenue, 0) AS total_revenue,
           CASE WHEN spend.date IS NULL THEN 0 ELSE total_spend END AS total_spend
    FROM calendar
    LEFT JOIN sales ON sales.date = calendar.date
    LEFT JOIN spend ON spend.date = calendar.date
)
SELECT *, total_revenue / nullif(total_spend, 0) AS roas FROM filled
