SELECT DISTINCT table_name, id, problem FROM (
    SELECT 'track' AS table_name, TrackId AS id, 'null_album' AS problem FROM track WHERE AlbumId IS NULL
    UNION ALL
    SELECT 'track', TrackId, 'unknown_album' FROM track t
    WHERE AlbumId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM album a WHERE a.AlbumId = t.AlbumId)
    UNION ALL
    SELECT 'album', AlbumId, 'null_artist' FROM album WHERE ArtistId IS NULL
    UNION ALL
    SELECT 'album', AlbumId, 'unknown_artist' FROM album a
    WHERE ArtistId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM artist r WHERE r.ArtistId = a.ArtistId)
    UNION ALL
    SELECT 'artist', ArtistId, 'duplicate_artist' FROM artist GROUP BY ArtistId HAVING count(*) > 1
) gaps
