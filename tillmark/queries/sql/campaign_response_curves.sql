SELECT campaign_id, count(*) AS training_rows, regr_slope(ln(clicks), ln(ad_spend)) AS elasticity,
       exp(regr_intercept(ln(clicks), ln(ad_spend))) AS base_clicks,
       regr_r2(ln(clicks), ln(ad_spend)) AS r2
FROM marketing
WHERE isfinite(ad_spend) AND ad_spend > 0 AND clicks > 0
GROUP BY campaign_id
HAVING count(*) >= 10 AND count(DISTINCT ad_spend) > 1 AND count(DISTINCT clicks) > 1
