WITH cells AS (
    SELECT 'raw_transactions' AS table_name,
           unnest(['order_id', 'customer_email', 'amount', 'transaction_date']) AS column_name,
           unnest([order_id, customer_email, NULL, transaction_date]) AS text,
           unnest([NULL, NULL, amount, NULL]) AS number
    FROM raw_transactions
    UNION ALL
    SELECT 'raw_marketing', unnest(['campaign_id', 'ad_spend', 'clicks', 'conversions', 'date']),
           unnest([campaign_id, NULL, NULL, NULL, date]),
           unnest([NULL, ad_spend, clicks, conversions, NULL])
    FROM raw_marketing
),
frequencies AS (
    SELECT *, count(*) AS times, text IS NULL AND number IS NULL AS missing FROM cells GROUP BY ALL
)
SELECT table_name, column_name, sum(times)::BIGINT AS row_count,
       coalesce(max(times) FILTER (missing), 0) AS null_count,
       count(*) FILTER (NOT missing) AS distinct_values,
       coalesce(max(times) FILTER (NOT missing), 0) AS top_count,
       min(number) FILTER (NOT isnan(number)) AS min_number,
       max(number) FILTER (NOT isnan(number)) AS max_number, max(length(text))::INT AS max_length
FROM frequencies
GROUP BY table_name, column_name
