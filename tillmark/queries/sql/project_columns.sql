SELECT day AS date, order_id, amount FROM kept
