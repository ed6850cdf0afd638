WITH months AS (
    SELECT date_trunc('month', date)::DATE AS month, sum(total_revenue) AS total_revenue,
           sum(total_revenue) / nullif(sum(total_spend), 0) AS roas
    FROM report GROUP BY 1
)
SELECT this.*,
       this.total_revenue / nullif(last_month.total_revenue, 0) AS revenue_vs_month,
       this.roas / nullif(last_month.roas, 0) AS roas_vs_month,
       this.total_revenue / nullif(last_year.total_revenue, 0) AS revenue_vs_year,
       this.roas / nullif(last_year.roas, 0) AS roas_vs_year
FROM months AS this
LEFT JOIN months AS last_month ON last_month.month = this.month - INTERVAL 1 MONTH
LEFT JOIN months AS last_year ON last_year.month = this.month - INTERVAL 1 YEAR
