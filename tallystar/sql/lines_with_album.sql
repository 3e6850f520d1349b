SELECT l.InvoiceLineId, l.TrackId, t.AlbumId, a.ArtistId
FROM invoice_line l LEFT JOIN track t ON l.TrackId = t.TrackId LEFT JOIN album a ON t.AlbumId = a.AlbumId
