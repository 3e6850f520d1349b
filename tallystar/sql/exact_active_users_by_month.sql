-- Exact distinct buying users per month, which the sketch-based estimate approximates.
SELECT CAST(year(event_date) AS INTEGER) AS year, CAST(month(event_date) AS INTEGER) AS month,
       CAST(count(DISTINCT user_id) AS DOUBLE) AS active_users
FROM ({typed_fact}) fact WHERE event_date IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2
