SELECT l.InvoiceLineId, a.ArtistId, r.Name AS artist_name
FROM invoice_line l LEFT JOIN track t ON l.TrackId = t.TrackId LEFT JOIN album a ON t.AlbumId = a.AlbumId
LEFT JOIN artist r ON a.ArtistId = r.ArtistId
