SELECT order_id, amount, amount::DOUBLE AS standard FROM raw_transactions
