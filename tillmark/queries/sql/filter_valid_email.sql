SELECT * FROM raw_transactions WHERE contains(customer_email, '@')
