SELECT InvoiceLineId, coalesce(Quantity, 1) AS quantity, UnitPrice AS unit_price,
       coalesce(Quantity, 1) * UnitPrice AS total_amount
FROM invoice_line
