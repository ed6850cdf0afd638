SELECT campaign_id, day AS date, ad_spend, clicks, conversions, 'feed' AS source FROM restatements
UNION ALL
SELECT campaign_id, day, sum(ad_spend), sum(clicks)::BIGINT, sum(conversions)::BIGINT, 'raw'
FROM marketing ANTI JOIN restatements USING (campaign_id, day)
WHERE day IS NOT NULL
GROUP BY campaign_id, day
