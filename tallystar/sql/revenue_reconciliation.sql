-- Revenue and event totals of the fact, both dimensions and three reports.
SELECT 'fact' AS source, CAST(sum(CAST(total_amount AS DECIMAL(18, 6))) AS DOUBLE) AS revenue, count(*) AS events FROM ({typed_fact}) fact
UNION ALL
SELECT 'dim_user', CAST(sum(CAST(total_spend AS DECIMAL(18, 6))) AS DOUBLE), CAST(sum(total_events) AS BIGINT) FROM ({dim_user}) d
UNION ALL
SELECT 'dim_track', CAST(sum(CAST(total_revenue AS DECIMAL(18, 6))) AS DOUBLE), CAST(sum(total_events) AS BIGINT) FROM ({dim_track}) d
UNION ALL
SELECT 'revenue_by_month_country', CAST(sum(CAST(revenue AS DECIMAL(18, 6))) AS DOUBLE), CAST(NULL AS BIGINT) FROM (SELECT CAST(year(f.event_date) AS INTEGER) AS year, CAST(month(f.event_date) AS INTEGER) AS month,
       monthname(f.event_date) AS month_name, u.country, CAST(sum(CAST(f.total_amount AS DECIMAL(18, 6))) AS DOUBLE) AS revenue
FROM ({typed_fact}) f JOIN ({dim_user}) u ON f.user_id = u.user_id
WHERE f.event_date IS NOT NULL
GROUP BY 1, 2, 3, 4) r
UNION ALL
SELECT 'weekend_revenue', CAST(sum(CAST(revenue AS DECIMAL(18, 6))) AS DOUBLE), CAST(sum(events) AS BIGINT) FROM (SELECT dayofweek(event_date) IN (0, 6) AS is_weekend, CAST(sum(CAST(total_amount AS DECIMAL(18, 6))) AS DOUBLE) AS revenue, count(*) AS events
FROM ({typed_fact}) fact WHERE event_date IS NOT NULL GROUP BY 1) w
UNION ALL
SELECT 'monthly_track_revenue', CAST(sum(CAST(revenue AS DECIMAL(18, 6))) AS DOUBLE), CAST(NULL AS BIGINT) FROM (SELECT CAST(year(f.event_date) AS INTEGER) AS year, CAST(month(f.event_date) AS INTEGER) AS month,
       f.track_id, CAST(sum(CAST(f.total_amount AS DECIMAL(18, 6))) AS DOUBLE) AS revenue
FROM ({typed_fact}) f JOIN ({dim_track}) t ON f.track_id = t.track_id
WHERE f.event_date IS NOT NULL
GROUP BY 1, 2, 3) m
