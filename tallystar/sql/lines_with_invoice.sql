SELECT l.InvoiceLineId, l.InvoiceId, l.TrackId, i.CustomerId, i.InvoiceDate
FROM invoice_line l LEFT JOIN invoice i ON l.InvoiceId = i.InvoiceId
