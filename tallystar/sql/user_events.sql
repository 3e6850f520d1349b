-- The curated purchase-event table built from the operational tables.
SELECT event_id, user_id, event_type, track_id, album_id, artist_id, unit_price, quantity, total_amount,
       invoice_id, invoice_date, event_date, country, city, session_id,
       user_id IS NOT NULL
         AND coalesce(sum(CAST(total_amount AS DECIMAL(18, 6))) OVER (PARTITION BY user_id), 0) < 5 AS is_trial_user
FROM (
    SELECT l.InvoiceLineId AS event_id,
           i.CustomerId AS user_id,
           'purchase' AS event_type,
           l.TrackId AS track_id,
           t.AlbumId AS album_id,
           al.ArtistId AS artist_id,
           l.UnitPrice AS unit_price,
           coalesce(l.Quantity, 1) AS quantity,
           coalesce(l.Quantity, 1) * l.UnitPrice AS total_amount,
           l.InvoiceId AS invoice_id,
           strftime(ts, '%Y-%m-%d %H:%M:%S') AS invoice_date,
           strftime(ts, '%Y-%m-%d') AS event_date,
           c.Country AS country,
           c.City AS city,
           CAST(l.InvoiceId AS VARCHAR) || '-' || CAST(i.CustomerId AS VARCHAR) AS session_id
    FROM invoice_line l
    LEFT JOIN (
        SELECT *,
               CASE WHEN regexp_full_match(regexp_replace(InvoiceDate, '^\s+|\s+$', '', 'g'),
                                           '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
                    THEN TRY_CAST(replace(regexp_replace(InvoiceDate, '^\s+|\s+$', '', 'g'), 'T', ' ') AS TIMESTAMP) END AS ts
        FROM invoice
    ) i ON l.InvoiceId = i.InvoiceId
    LEFT JOIN store_customer c ON i.CustomerId = c.CustomerId
    LEFT JOIN track t ON l.TrackId = t.TrackId
    LEFT JOIN album al ON t.AlbumId = al.AlbumId
    LEFT JOIN artist ar ON al.ArtistId = ar.ArtistId
) joined
