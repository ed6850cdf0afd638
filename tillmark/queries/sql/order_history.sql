WITH daily_runs AS (SELECT DISTINCT order_id, received_at::DATE AS run FROM versions),
current AS (
    SELECT daily_runs.*, customer_email, number, transaction_date,
           good_amount AND good_email AS is_valid
    FROM daily_runs JOIN versions
      ON daily_runs.order_id = versions.order_id AND (row_id IS NULL OR received_at::DATE <= run)
    QUALIFY row_number() OVER (
        PARTITION BY daily_runs.order_id, run
        ORDER BY transaction_date DESC NULLS LAST, number DESC NULLS LAST,
                 customer_email DESC NULLS LAST) = 1
),
starts AS (
    SELECT * FROM current
    QUALIFY row_number() OVER (
        PARTITION BY order_id, customer_email, number, transaction_date
        ORDER BY run NULLS FIRST) = 1
)
SELECT order_id, (row_number() OVER in_time)::INT AS version_no, customer_email, number AS amount,
       transaction_date, run AS valid_from, lead(run) OVER in_time AS valid_to, is_valid
FROM starts
WINDOW in_time AS (PARTITION BY order_id ORDER BY run NULLS FIRST)
