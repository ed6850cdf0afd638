SELECT campaign_id, min(day) AS first_date, max(day) AS last_date,
       count(DISTINCT day) AS active_days, sum(ad_spend) AS total_spend,
       sum(clicks)::BIGINT AS total_clicks, sum(conversions)::BIGINT AS total_conversions,
       total_spend / nullif(total_clicks, 0) AS cost_per_click,
       total_conversions / nullif(total_clicks, 0) AS conversion_rate,
       total_spend / nullif(total_conversions, 0) AS cost_per_conversion
FROM marketing
GROUP BY campaign_id
