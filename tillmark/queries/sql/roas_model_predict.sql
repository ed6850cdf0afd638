SELECT plan_id, plan_date, predicted_roas FROM scored_plans
