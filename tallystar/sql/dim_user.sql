-- One row per user of the fact (the null user included).
SELECT user_id,
       min(event_date) AS first_event_date,
       max(event_date) AS last_event_date,
       count(*) AS total_events,
       count(DISTINCT invoice_id) AS total_orders,
       CAST(sum(CAST(total_amount AS DECIMAL(18, 6))) AS DOUBLE) AS total_spend,
       CAST(sum(CAST(total_amount AS DECIMAL(18, 6))) AS DOUBLE) / nullif(count(total_amount), 0) AS avg_order_value,
       max(country) AS country,
       max(city) AS city,
       bool_or(is_trial_user) AS is_trial_user
FROM ({typed_fact}) fact
GROUP BY user_id
