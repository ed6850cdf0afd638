WITH usable AS (SELECT * FROM usable_versions WHERE row_id IS NOT NULL),
-- An order can only count for a date that one of its versions has.
snapshots AS (
    SELECT DISTINCT order_id, day AS date, unnest([1, 7, 4000000]) AS delay
    FROM usable WHERE day IS NOT NULL
),
chosen AS (
    SELECT date, delay,
           CASE WHEN day = date AND good_amount AND good_email THEN amount END AS amount
    FROM snapshots LEFT JOIN usable
      ON snapshots.order_id = usable.order_id AND received_at::DATE <= date + delay
    QUALIFY row_number() OVER (
        PARTITION BY snapshots.order_id, date, delay
        ORDER BY transaction_date DESC NULLS LAST, number DESC NULLS LAST,
                 customer_email DESC NULLS LAST) = 1
)
SELECT date, coalesce(sum(amount) FILTER (delay = 1), 0) AS revenue_day1,
       coalesce(sum(amount) FILTER (delay = 7), 0) AS revenue_day7,
       coalesce(sum(amount) FILTER (delay > 7), 0) AS revenue_final
FROM chosen
GROUP BY date
