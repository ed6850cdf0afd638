SELECT campaign_id, count(*) AS row_count,
       count(*) - count(DISTINCT (day, ad_spend, clicks, conversions)) AS extra_copies,
       count(DISTINCT day) FILTER (kinds > 1) AS conflicting_days,
       count(*) - count(day) AS undated_rows,
       count(*) FILTER (ad_spend + clicks + conversions IS NULL OR isnan(ad_spend))
           AS incomplete_rows,
       count(*) FILTER (ad_spend < 0 OR clicks < 0 OR conversions < 0) AS negative_rows,
       count(*) FILTER (conversions > clicks) AS impossible_rows
FROM (SELECT *, count(DISTINCT (ad_spend, clicks, conversions))
                    OVER (PARTITION BY campaign_id, day) AS kinds
      FROM marketing)
GROUP BY campaign_id
