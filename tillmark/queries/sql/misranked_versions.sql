SELECT order_id, picked.transaction_date AS picked_date_text, picked.amount AS picked_amount,
       latest.transaction_date AS latest_date_text, latest.amount AS latest_amount
FROM (SELECT * FROM ranked WHERE row_num = 1) AS picked
JOIN (SELECT * FROM ranked
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY day DESC NULLS LAST, row_num) = 1
     ) AS latest USING (order_id)
WHERE picked.day IS DISTINCT FROM latest.day
