WITH new_sales AS (
    SELECT day AS date, sum(amount) AS total_revenue, count(*) AS total_orders
    FROM merged GROUP BY 1
),
new_spend AS (
    SELECT day AS date, sum(ad_spend) AS total_spend, sum(clicks)::BIGINT AS total_clicks,
           sum(conversions)::BIGINT AS total_conversions
    FROM (SELECT * FROM restatements
          UNION ALL SELECT * FROM marketing ANTI JOIN restatements USING (campaign_id, day))
    GROUP BY 1
)
SELECT *, total_revenue / nullif(total_spend, 0) AS roas, total_spend / total_orders AS cpa
FROM new_sales JOIN new_spend USING (date)
