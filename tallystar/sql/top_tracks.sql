SELECT track_id, album_id, artist_id, total_revenue, total_events
FROM ({dim_track}) dim_track
ORDER BY total_revenue DESC NULLS LAST, track_id ASC NULLS LAST, album_id ASC NULLS LAST, artist_id ASC NULLS LAST
LIMIT 10
