SELECT date_trunc('month', day)::DATE AS month, count(*) AS total_orders,
       quantile_cont(amount, 0.25) AS p25, quantile_cont(amount, 0.50) AS p50,
       quantile_cont(amount, 0.90) AS p90, quantile_cont(amount, 0.99) AS p99
FROM kept
GROUP BY 1
