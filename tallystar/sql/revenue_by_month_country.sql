SELECT CAST(year(f.event_date) AS INTEGER) AS year, CAST(month(f.event_date) AS INTEGER) AS month,
       monthname(f.event_date) AS month_name, u.country, CAST(sum(CAST(f.total_amount AS DECIMAL(18, 6))) AS DOUBLE) AS revenue
FROM ({typed_fact}) f JOIN ({dim_user}) u ON f.user_id = u.user_id
WHERE f.event_date IS NOT NULL
GROUP BY 1, 2, 3, 4
ORDER BY year, month, revenue DESC NULLS LAST, country ASC NULLS LAST
