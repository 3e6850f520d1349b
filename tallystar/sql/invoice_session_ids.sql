SELECT InvoiceId, CustomerId, CAST(InvoiceId AS VARCHAR) || '-' || CAST(CustomerId AS VARCHAR) AS session_id FROM invoice
