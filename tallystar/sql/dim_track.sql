-- One row per (track, album, artist) of the fact.
SELECT track_id, album_id, artist_id,
       min(event_date) AS first_event_date,
       max(event_date) AS last_event_date,
       count(*) AS total_events,
       count(DISTINCT invoice_id) AS total_orders,
       CAST(sum(CAST(total_amount AS DECIMAL(18, 6))) AS DOUBLE) AS total_revenue,
       CAST(sum(CAST(total_amount AS DECIMAL(18, 6))) AS DOUBLE) / nullif(count(total_amount), 0) AS avg_line_revenue
FROM ({typed_fact}) fact
GROUP BY track_id, album_id, artist_id
