SELECT unnest(['intercept', 'total_spend', 'total_clicks', 'total_conversions']) AS term,
       unnest([intercept, per_a, per_b, per_c]) AS coefficient, days AS training_days
FROM fits
WHERE name = 'all'
