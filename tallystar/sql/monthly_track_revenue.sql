SELECT CAST(year(f.event_date) AS INTEGER) AS year, CAST(month(f.event_date) AS INTEGER) AS month,
       f.track_id, CAST(sum(CAST(f.total_amount AS DECIMAL(18, 6))) AS DOUBLE) AS revenue
FROM ({typed_fact}) f JOIN ({dim_track}) t ON f.track_id = t.track_id
WHERE f.event_date IS NOT NULL
GROUP BY 1, 2, 3
ORDER BY year, month, revenue DESC NULLS LAST, track_id ASC
