SELECT order_id, customer_email, amount, transaction_date FROM ranked WHERE row_num = 1
