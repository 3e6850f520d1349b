SELECT l.InvoiceLineId, l.TrackId, t.AlbumId, l.UnitPrice AS line_unit_price, t.UnitPrice AS track_unit_price
FROM invoice_line l LEFT JOIN track t ON l.TrackId = t.TrackId
