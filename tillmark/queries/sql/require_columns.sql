SELECT * REPLACE (coalesce(campaign_id, error('campaign_id is required')) AS campaign_id)
FROM raw_marketing
