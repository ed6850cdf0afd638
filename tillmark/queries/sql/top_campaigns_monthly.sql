WITH competing AS (
    SELECT date_trunc('month', day)::DATE AS month, campaign_id,
           sum(conversions)::BIGINT AS total_conversions, sum(ad_spend) AS total_spend
    FROM marketing WHERE day IS NOT NULL GROUP BY 1, 2 HAVING total_conversions > 0
)
SELECT month,
       (row_number() OVER (PARTITION BY month ORDER BY total_conversions DESC, campaign_id))::INT
           AS place,
       campaign_id, total_conversions, total_spend,
       total_conversions / sum(total_conversions) OVER (PARTITION BY month) AS conversion_share
FROM competing
QUALIFY place <= 10
