SELECT InvoiceId, InvoiceDate FROM invoice
WHERE InvoiceDate IS NOT NULL
  AND (NOT regexp_full_match(regexp_replace(InvoiceDate, '^\s+|\s+$', '', 'g'),
                             '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
       OR TRY_CAST(replace(regexp_replace(InvoiceDate, '^\s+|\s+$', '', 'g'), 'T', ' ') AS TIMESTAMP) IS NULL)
