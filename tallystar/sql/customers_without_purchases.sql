SELECT CustomerId, Country, City FROM store_customer c
WHERE NOT EXISTS (SELECT 1 FROM invoice i JOIN invoice_line l ON l.InvoiceId = i.InvoiceId WHERE i.CustomerId = c.CustomerId)
