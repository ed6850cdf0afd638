WITH dates AS (
    SELECT 'transactions' AS feed, day FROM raw_versions
    UNION ALL SELECT 'marketing', day FROM marketing
),
calendar AS (
    SELECT feed, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date
    FROM dates GROUP BY feed
),
days AS (
    SELECT calendar.*, count(day) AS row_count
    FROM calendar LEFT JOIN dates ON dates.feed = calendar.feed AND day = date
    GROUP BY calendar.feed, date
)
SELECT today.*, CASE WHEN count(earlier.date) = 4 THEN median(earlier.row_count) END AS usual_rows,
       today.row_count < usual_rows / 2 AS is_drop
FROM days AS today
LEFT JOIN days AS earlier
  ON earlier.feed = today.feed AND today.date - earlier.date IN (7, 14, 21, 28)
GROUP BY today.feed, today.date, today.row_count
