SELECT 'raw' AS zone, 'transactions' AS table_name, 4 AS column_count, count(*) AS row_count
FROM raw_transactions
UNION ALL SELECT 'raw', 'marketing_performance', 5, count(*) FROM raw_marketing
UNION ALL SELECT 'staging', 'cleaned_transactions', 4, count(*) FROM kept
UNION ALL SELECT 'gold', 'marketing_roi_dashboard', 8, count(*) FROM report
