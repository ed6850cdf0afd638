SELECT order_id,
       CASE WHEN order_id NOT IN (SELECT order_id FROM raw_transactions) THEN 'unknown_order'
            WHEN amount IS NULL THEN 'dropped_order'
            WHEN lines IS NULL THEN 'no_lines'
            WHEN priced < lines THEN 'unpriced_line'
            WHEN abs(line_total - amount) > 0.005 THEN 'amount_differs' END AS finding,
       amount AS order_amount, coalesce(lines, 0) AS line_count, line_total
FROM kept FULL JOIN (
    SELECT order_id, count(*) AS lines, count(*) FILTER (isfinite(amount)) AS priced,
           sum(amount) FILTER (isfinite(amount)) AS line_total
    FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id
) USING (order_id)
WHERE finding IS NOT NULL
