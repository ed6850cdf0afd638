SELECT nullif(order_id, '') AS order_id, nullif(customer_email, '') AS customer_email, amount,
       nullif(transaction_date, '') AS transaction_date
FROM raw_transactions
