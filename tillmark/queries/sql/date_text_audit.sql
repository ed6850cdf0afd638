WITH texts AS (
    SELECT 'transactions' AS source, transaction_date AS date_text, day,
           good_amount AND good_email AND row_number() OVER (
               PARTITION BY order_id
               ORDER BY transaction_date DESC NULLS LAST, number DESC NULLS LAST,
                        customer_email DESC NULLS LAST) = 1 AS used
    FROM versions
    UNION ALL SELECT 'marketing', date, day, true FROM campaign_rows
)
SELECT source, date_text,
       CASE WHEN date_text IS NULL THEN 'missing'
            WHEN day IS NULL THEN 'unreadable'
            WHEN length(date_text) < 10 THEN 'unpadded' END AS problem,
       count(*) AS row_count, count(*) FILTER (used) AS used_rows
FROM texts
WHERE problem IS NOT NULL
GROUP BY 1, 2, 3
