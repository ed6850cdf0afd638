WITH copies AS (
    SELECT day AS date, ad_spend,
           row_number() OVER (PARTITION BY campaign_id, day, ad_spend, clicks, conversions) AS copy
    FROM marketing
)
SELECT date, count(*) FILTER (copy > 1) AS extra_copies, sum(ad_spend) AS reported_spend,
       sum(ad_spend) FILTER (copy = 1) AS distinct_spend,
       total_revenue / nullif(reported_spend, 0) AS reported_roas,
       total_revenue / nullif(distinct_spend, 0) AS distinct_roas
FROM copies JOIN sales USING (date)
GROUP BY date, total_revenue
