WITH rival_versions AS (
    SELECT DISTINCT order_id, transaction_date, number, customer_email, good_amount, good_email
    FROM raw_versions
    QUALIFY rank() OVER (PARTITION BY order_id ORDER BY transaction_date DESC NULLS LAST) = 1
)
SELECT order_id, transaction_date, count(*) AS rivals,
       count(*) FILTER (good_amount AND good_email) AS valid_rivals,
       min(number) AS min_amount, max(number) AS max_amount
FROM rival_versions
GROUP BY order_id, transaction_date
HAVING rivals > 1
