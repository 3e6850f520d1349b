-- Revenue, events and distinct tracks per media type, the media type looked up from each fact row's track.
SELECT t.MediaTypeId AS media_type_id, m.Name AS media_type_name,
       CAST(sum(CAST(f.total_amount AS DECIMAL(18, 6))) AS DOUBLE) AS revenue,
       count(*) AS events,
       count(DISTINCT f.track_id) AS tracks
FROM ({typed_fact}) f
LEFT JOIN track t ON f.track_id = t.TrackId
LEFT JOIN media_type m ON t.MediaTypeId = m.MediaTypeId
GROUP BY t.MediaTypeId, m.Name
ORDER BY revenue DESC NULLS LAST, media_type_id ASC NULLS LAST
