-- Revenue and events per calendar day, zero on days without sales.
SELECT spine.date_key,
       coalesce(daily.revenue, 0) AS revenue,
       coalesce(daily.events, 0) AS events
FROM (SELECT CAST(d AS DATE) AS date_key
FROM (SELECT min(event_date) AS lo, max(event_date) AS hi FROM ({typed_fact}) fact) bounds,
     generate_series(CAST(bounds.lo AS TIMESTAMP), CAST(bounds.hi AS TIMESTAMP), INTERVAL 1 DAY) AS days(d)) spine
LEFT JOIN (
    SELECT event_date, CAST(sum(CAST(total_amount AS DECIMAL(18, 6))) AS DOUBLE) AS revenue, count(*) AS events
    FROM ({typed_fact}) fact WHERE event_date IS NOT NULL GROUP BY event_date
) daily ON daily.event_date = spine.date_key
