WITH shares AS (
    SELECT campaign_id, ad_spend, day,
           CASE WHEN conversions > 0 THEN conversions
                / sum(conversions) FILTER (conversions > 0) OVER (PARTITION BY day) END AS share
    FROM marketing
)
SELECT campaign_id, coalesce(sum(share * total_revenue), 0) AS attributed_revenue,
       sum(ad_spend) AS total_spend, attributed_revenue / nullif(total_spend, 0) AS roas
FROM shares LEFT JOIN sales ON date = day
GROUP BY campaign_id
