SELECT InvoiceLineId, InvoiceId, TrackId, missing_invoice, missing_track
FROM (
    SELECT l.InvoiceLineId, l.InvoiceId, l.TrackId,
           NOT EXISTS (SELECT 1 FROM invoice i WHERE i.InvoiceId = l.InvoiceId) AS missing_invoice,
           NOT EXISTS (SELECT 1 FROM track t WHERE t.TrackId = l.TrackId) AS missing_track
    FROM invoice_line l
) flagged
WHERE missing_invoice OR missing_track
