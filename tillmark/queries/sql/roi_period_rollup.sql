SELECT grain, date_trunc(nullif(grain, 'all'), date)::DATE AS period_start, count(*) AS days,
       sum(total_orders)::BIGINT AS total_orders, sum(total_revenue) AS total_revenue,
       sum(total_spend) AS total_spend, sum(total_revenue) / nullif(sum(total_spend), 0) AS roas,
       sum(total_spend) / sum(total_orders) AS cpa
FROM (SELECT *, unnest(['week', 'month', 'quarter', 'year', 'all']) AS grain FROM report)
GROUP BY 1, 2
