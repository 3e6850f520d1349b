WITH fact AS (SELECT * FROM ({typed_fact}) f), users AS (
    SELECT user_id, date_diff('day', max(event_date), (SELECT max(event_date) FROM fact)) AS recency_days,
           count(DISTINCT invoice_id) AS orders, coalesce(sum(CAST(total_amount AS DECIMAL(28, 6))), 0) AS spend
    FROM fact WHERE user_id IS NOT NULL GROUP BY user_id HAVING max(event_date) IS NOT NULL
)
SELECT user_id, recency_days, orders, CAST(spend AS DOUBLE) AS spend,
       1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS monetary_score
FROM users
