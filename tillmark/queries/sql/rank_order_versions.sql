SELECT order_id, customer_email, amount, transaction_date, row_num FROM ranked
