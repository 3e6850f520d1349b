WITH fact AS (
    SELECT user_id, date_trunc('month', event_date)::DATE AS month, total_amount
    FROM ({typed_fact}) f WHERE user_id IS NOT NULL AND event_date IS NOT NULL
), cohort AS (
    SELECT user_id, min(month) AS cohort_month FROM fact GROUP BY user_id
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_users FROM cohort GROUP BY cohort_month
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_users,
       count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) / cohort_users AS retention,
       CAST(sum(CAST(total_amount AS DECIMAL(28, 6))) AS DOUBLE) AS revenue
FROM fact JOIN cohort USING (user_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_users
