SELECT user_id,
       CASE WHEN user_id IS NOT NULL THEN CAST(coalesce(sum(CAST(total_amount AS DECIMAL(18, 6))), 0) AS DOUBLE) END AS lifetime_spend,
       user_id IS NOT NULL AND coalesce(sum(CAST(total_amount AS DECIMAL(18, 6))), 0) < 5 AS is_trial_user
FROM ({user_events}) user_events GROUP BY user_id
