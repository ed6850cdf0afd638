SELECT date, roas,
       CASE WHEN count(*) OVER history >= 14 THEN median(roas) OVER history END AS baseline,
       CASE WHEN count(*) OVER history >= 14 THEN mad(roas) OVER history END AS spread,
       abs(roas - baseline) > 5 * spread AS is_anomaly
FROM report
WHERE isfinite(roas)
WINDOW history AS (
    ORDER BY date RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
