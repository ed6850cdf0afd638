SELECT order_id, customer_email, amount, day AS transaction_date FROM kept
