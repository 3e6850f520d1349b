SELECT l.InvoiceLineId, l.InvoiceId, i.CustomerId, c.Country, c.City
FROM invoice_line l LEFT JOIN invoice i ON l.InvoiceId = i.InvoiceId LEFT JOIN store_customer c ON i.CustomerId = c.CustomerId
