SELECT order_id, customer_email, amount, transaction_date,
       CASE WHEN row_num > 1 THEN 'superseded'
            WHEN NOT good_amount THEN 'bad_amount'
            WHEN NOT good_email THEN 'bad_email' END AS reason
FROM ranked
WHERE reason IS NOT NULL
