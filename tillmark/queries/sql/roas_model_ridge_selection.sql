SELECT round(log10(penalty))::INT AS exponent, penalty,
       avg(pow(y - (intercept + per_a * a + per_b * b + per_c * c), 2)) AS cv_error,
       row_number() OVER (ORDER BY cv_error, penalty DESC) = 1 AS is_best
FROM training JOIN fits ON name = 'without ' || fold
GROUP BY penalty
