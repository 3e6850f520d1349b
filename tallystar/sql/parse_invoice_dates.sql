SELECT InvoiceId, InvoiceDate, ts AS invoice_ts,
       strftime(ts, '%Y-%m-%d %H:%M:%S') AS invoice_date_text, strftime(ts, '%Y-%m-%d') AS event_date_text
FROM (
    SELECT InvoiceId, InvoiceDate,
           CASE WHEN regexp_full_match(regexp_replace(InvoiceDate, '^\s+|\s+$', '', 'g'),
                                       '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
                THEN TRY_CAST(replace(regexp_replace(InvoiceDate, '^\s+|\s+$', '', 'g'), 'T', ' ') AS TIMESTAMP) END AS ts
    FROM invoice
) parsed
