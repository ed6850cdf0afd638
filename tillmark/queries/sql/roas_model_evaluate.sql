SELECT count(*) AS days, avg(abs(miss)) AS mean_absolute_error,
       avg(miss * miss) AS mean_squared_error,
       1 - sum(miss * miss) / nullif(sum((y - my) * (y - my)), 0) AS r2
FROM (SELECT y, my, y - (intercept + per_a * a + per_b * b + per_c * c) AS miss
      FROM training JOIN fits ON name = 'all')
