SELECT TrackId, AlbumId, Name FROM track t
WHERE NOT EXISTS (SELECT 1 FROM invoice_line l WHERE l.TrackId = t.TrackId)
