WITH originals AS (
    SELECT * FROM campaign_rows WHERE row_id IS NOT NULL AND day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY campaign_id, day ORDER BY received_at, row_id) = 1
)
SELECT day AS date, count(*) AS campaigns,
       count(*) FILTER (first.ad_spend IS DISTINCT FROM last.ad_spend
                        OR first.clicks IS DISTINCT FROM last.clicks
                        OR first.conversions IS DISTINCT FROM last.conversions)
           AS restated_campaigns,
       sum(first.ad_spend) AS first_spend, sum(last.ad_spend) AS last_spend,
       sum(first.conversions)::BIGINT AS first_conversions,
       sum(last.conversions)::BIGINT AS last_conversions
FROM originals AS first JOIN restatements AS last USING (campaign_id, day)
GROUP BY day
