SELECT plan_date,
       (row_number() OVER (PARTITION BY plan_date ORDER BY predicted_gain DESC, plan_id))::INT
           AS place,
       plan_id, predicted_roas, predicted_gain
FROM (SELECT *, (predicted_roas - 1) * total_spend AS predicted_gain FROM scored_plans)
WHERE plan_date IS NOT NULL AND predicted_roas IS NOT NULL AND total_spend > 0
QUALIFY place <= 3
