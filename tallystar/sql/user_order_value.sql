SELECT user_id, CAST(sum(CAST(total_amount AS DECIMAL(18, 6))) AS DOUBLE) AS total_spend, count(DISTINCT invoice_id) AS total_orders,
       CAST(sum(CAST(total_amount AS DECIMAL(18, 6))) AS DOUBLE) / nullif(count(DISTINCT invoice_id), 0) AS spend_per_order
FROM ({typed_fact}) fact WHERE user_id IS NOT NULL GROUP BY user_id
