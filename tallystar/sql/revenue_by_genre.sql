-- Revenue, events and distinct tracks per genre, the genre looked up from each fact row's track.
SELECT t.GenreId AS genre_id, g.Name AS genre_name,
       CAST(sum(CAST(f.total_amount AS DECIMAL(18, 6))) AS DOUBLE) AS revenue,
       count(*) AS events,
       count(DISTINCT f.track_id) AS tracks
FROM ({typed_fact}) f
LEFT JOIN track t ON f.track_id = t.TrackId
LEFT JOIN genre g ON t.GenreId = g.GenreId
GROUP BY t.GenreId, g.Name
ORDER BY revenue DESC NULLS LAST, genre_id ASC NULLS LAST
