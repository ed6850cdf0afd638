SELECT order_id,
       CASE WHEN kept.amount IS NULL THEN 'insert'
            WHEN merged.amount IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       kept.customer_email AS old_email, merged.customer_email AS new_email,
       kept.amount AS old_amount, merged.amount AS new_amount,
       kept.day AS old_date, merged.day AS new_date
FROM kept FULL JOIN merged USING (order_id)
WHERE old_email IS DISTINCT FROM new_email OR old_amount IS DISTINCT FROM new_amount
   OR old_date IS DISTINCT FROM new_date
