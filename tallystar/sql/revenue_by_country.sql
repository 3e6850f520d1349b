SELECT u.country, CAST(sum(CAST(f.total_amount AS DECIMAL(18, 6))) AS DOUBLE) AS revenue, count(DISTINCT f.user_id) AS users, count(*) AS events
FROM ({typed_fact}) f JOIN ({dim_user}) u ON f.user_id = u.user_id
GROUP BY u.country
ORDER BY revenue DESC NULLS LAST, u.country ASC NULLS LAST
