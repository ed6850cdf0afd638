SELECT order_id, customer_email, lower(customer_email) AS standard FROM raw_transactions
