SELECT event_id, user_id, total_amount,
       CASE WHEN user_id IS NOT NULL THEN CAST(coalesce(sum(CAST(total_amount AS DECIMAL(18, 6))) OVER (PARTITION BY user_id), 0) AS DOUBLE) END AS lifetime_spend
FROM ({user_events}) user_events
