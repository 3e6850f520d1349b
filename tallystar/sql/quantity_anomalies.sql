SELECT InvoiceLineId, Quantity,
       CASE WHEN Quantity IS NULL THEN 'missing' WHEN Quantity = 0 THEN 'zero' ELSE 'negative' END AS reason
FROM invoice_line WHERE Quantity IS NULL OR Quantity <= 0
