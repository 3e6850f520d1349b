SELECT CAST(year(event_date) AS INTEGER) AS year, CAST(month(event_date) AS INTEGER) AS month,
       count(DISTINCT user_id) AS active_users
FROM ({typed_fact}) fact WHERE event_date IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2
