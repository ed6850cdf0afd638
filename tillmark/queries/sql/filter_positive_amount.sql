SELECT * FROM raw_transactions WHERE amount > 0 AND NOT isnan(amount)
