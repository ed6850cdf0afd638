SELECT date, total_spend, total_orders, cpa FROM report
