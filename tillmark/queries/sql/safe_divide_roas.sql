SELECT date, total_revenue, total_spend, roas FROM report
