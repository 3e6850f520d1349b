SELECT lines, count(*) AS invoices
FROM (SELECT invoice_id, count(*) AS lines FROM ({typed_fact}) fact WHERE invoice_id IS NOT NULL GROUP BY invoice_id) sizes
GROUP BY lines
