SELECT CAST(year(first_event_date) AS INTEGER) AS year, CAST(month(first_event_date) AS INTEGER) AS month,
       count(*) AS new_users
FROM ({dim_user}) dim_user WHERE user_id IS NOT NULL AND first_event_date IS NOT NULL GROUP BY 1, 2
