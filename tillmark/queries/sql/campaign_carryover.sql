WITH days AS (
    SELECT campaign_id, day AS date,
           coalesce(sum(ad_spend) FILTER (ad_spend > 0 AND isfinite(ad_spend)), 0) AS spend
    FROM marketing WHERE day IS NOT NULL GROUP BY 1, 2
)
SELECT today.*, sum(earlier.spend * pow(0.7::DOUBLE, today.date - earlier.date)) AS carried_spend
FROM days AS today
JOIN days AS earlier ON earlier.campaign_id = today.campaign_id AND earlier.date <= today.date
GROUP BY today.campaign_id, today.date, today.spend
