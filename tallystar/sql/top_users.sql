SELECT user_id, country, city, total_spend
FROM ({dim_user}) dim_user
ORDER BY total_spend DESC NULLS LAST, user_id ASC NULLS LAST
LIMIT 10
