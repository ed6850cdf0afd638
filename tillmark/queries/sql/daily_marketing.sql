SELECT * FROM spend
