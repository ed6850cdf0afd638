SELECT refresh_no, date, total_revenue, total_orders, total_spend,
       total_revenue / nullif(total_spend, 0) AS roas
FROM (SELECT 1 AS refresh_no, * FROM sales
      UNION ALL SELECT 2, day, sum(amount), count(*) FROM merged GROUP BY day)
JOIN spend USING (date)
