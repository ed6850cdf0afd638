WITH placed AS (
    SELECT *, date_trunc('month', min(day) OVER (PARTITION BY customer_email))::DATE AS cohort_month
    FROM dated
),
cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_email) AS size,
           (SELECT sum(ad_spend) FROM marketing
            WHERE date_trunc('month', marketing.day) = cohort_month) AS cost
    FROM placed GROUP BY cohort_month
),
activity AS (
    SELECT cohort_month, date_diff('month', cohort_month, day)::INT AS months_since,
           count(DISTINCT customer_email) AS active_customers, sum(amount) AS revenue
    FROM placed GROUP BY 1, 2
)
SELECT cohort_month, months_since, active_customers, active_customers / size AS retention, revenue,
       sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since) AS cumulative_revenue,
       cumulative_revenue / nullif(cost, 0) AS payback
FROM activity JOIN cohorts USING (cohort_month)
