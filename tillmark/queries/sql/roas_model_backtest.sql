SELECT date_trunc('month', date)::DATE AS month, days AS train_days, count(*) AS test_days,
       avg(abs(y - (intercept + per_a * a + per_b * b + per_c * c))) AS model_error,
       avg(abs(y - my)) AS baseline_error
FROM training JOIN fits ON name = 'before ' || date_trunc('month', date)::DATE
WHERE days >= 60
GROUP BY 1, 2
