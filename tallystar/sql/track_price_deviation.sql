SELECT l.InvoiceLineId, l.TrackId, l.UnitPrice AS line_price, t.UnitPrice AS list_price
FROM invoice_line l JOIN track t ON l.TrackId = t.TrackId
WHERE l.UnitPrice IS NOT NULL AND round(l.UnitPrice, 2) <> round(t.UnitPrice, 2)
