SELECT order_id, transaction_date, day AS standard FROM raw_versions
