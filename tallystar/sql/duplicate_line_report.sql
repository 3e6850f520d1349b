SELECT InvoiceLineId, count(*) AS copies,
       count(DISTINCT (InvoiceId, TrackId, UnitPrice, Quantity)) = 1
         AND count(DISTINCT (InvoiceId IS NULL, TrackId IS NULL, UnitPrice IS NULL, Quantity IS NULL)) = 1 AS identical
FROM invoice_line GROUP BY InvoiceLineId HAVING count(*) > 1
