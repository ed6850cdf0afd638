SELECT date,
       (count(*) OVER week)::INT AS days_7,
       sum(total_revenue) OVER week / nullif(sum(total_spend) OVER week, 0) AS roas_7,
       sum(total_spend) OVER week / sum(total_orders) OVER week AS cpa_7,
       (count(*) OVER four_weeks)::INT AS days_28,
       sum(total_revenue) OVER four_weeks / nullif(sum(total_spend) OVER four_weeks, 0) AS roas_28,
       sum(total_spend) OVER four_weeks / sum(total_orders) OVER four_weeks AS cpa_28
FROM report
WINDOW week AS (ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING),
       four_weeks AS (ORDER BY date RANGE INTERVAL 27 DAYS PRECEDING)
