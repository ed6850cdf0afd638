SELECT date_trunc('month', day)::DATE AS month,
       CASE WHEN row_num > 1 THEN 'superseded'
            WHEN NOT good_amount THEN 'bad_amount'
            WHEN NOT good_email THEN 'bad_email'
            WHEN day IS NULL THEN 'undated'
            WHEN spend.date IS NULL THEN 'no_marketing' ELSE 'reported' END AS fate,
       count(*) AS row_count, round(coalesce(sum(number), 0), 2) AS amount
FROM ranked LEFT JOIN spend ON spend.date = day
GROUP BY 1, 2
