SELECT i.CustomerId,
       CAST(coalesce(sum(CAST(coalesce(l.Quantity, 1) * l.UnitPrice AS DECIMAL(18, 6))), 0) AS DOUBLE) AS spend,
       count(*) AS lines,
       coalesce(sum(CAST(coalesce(l.Quantity, 1) * l.UnitPrice AS DECIMAL(18, 6))), 0) < 5 AS is_trial_user
FROM invoice_line l JOIN invoice i ON l.InvoiceId = i.InvoiceId
WHERE i.CustomerId IS NOT NULL GROUP BY i.CustomerId
