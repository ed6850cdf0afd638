WITH delays AS (
    SELECT 'transactions' AS feed, (received_at::DATE - day)::INT AS delay_days FROM feed_versions
    UNION ALL
    SELECT 'marketing', received_at::DATE - day FROM campaign_rows WHERE row_id IS NOT NULL
),
shares AS (
    SELECT *, cume_dist() OVER (PARTITION BY feed, delay_days IS NULL ORDER BY delay_days) AS share
    FROM delays
)
SELECT feed, delay_days::INT AS delay_days, count(*) AS row_count,
       max(share) FILTER (delay_days IS NOT NULL) AS cumulative_share
FROM shares
GROUP BY feed, delay_days
