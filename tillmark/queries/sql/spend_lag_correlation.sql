WITH pairs AS (
    SELECT sales.date - spend.date AS lag_days, total_spend, total_revenue
    FROM spend JOIN sales ON sales.date BETWEEN spend.date AND spend.date + 14
    WHERE isfinite(total_spend) AND isfinite(total_revenue)
)
SELECT lag_days::INT AS lag_days, count(total_spend) AS pairs,
       CASE WHEN count(DISTINCT total_spend) > 1 AND count(DISTINCT total_revenue) > 1
            THEN corr(total_spend, total_revenue) END AS correlation
FROM range(15) AS lags(lag_days) LEFT JOIN pairs USING (lag_days)
GROUP BY lag_days
