SELECT country, count(*) AS users, count(*) FILTER (WHERE is_trial_user) AS trial_users
FROM ({dim_user}) dim_user WHERE user_id IS NOT NULL GROUP BY country
