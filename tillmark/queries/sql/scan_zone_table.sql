SELECT * FROM raw_marketing
