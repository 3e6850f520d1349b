-- Staged rows with a non-null value that fails to convert, and which columns failed.
SELECT event_id, invoice_date, event_date, failed_columns
FROM (
    SELECT event_id, invoice_date, event_date,
           list_sort(list_filter([
               CASE WHEN artist_id IS NOT NULL AND TRY_CAST(round(artist_id) AS BIGINT) IS NULL THEN 'artist_id' END,
               CASE WHEN album_id IS NOT NULL AND TRY_CAST(round(album_id) AS BIGINT) IS NULL THEN 'album_id' END,
               CASE WHEN event_date IS NOT NULL AND (NOT regexp_full_match(regexp_replace(event_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                         OR TRY_CAST(regexp_replace(event_date, '^\s+|\s+$', '', 'g') AS DATE) IS NULL) THEN 'event_date' END,
               CASE WHEN invoice_date IS NOT NULL AND (NOT regexp_full_match(regexp_replace(invoice_date, '^\s+|\s+$', '', 'g'),
                         '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
                         OR TRY_CAST(regexp_replace(invoice_date, '^\s+|\s+$', '', 'g') AS TIMESTAMP) IS NULL) THEN 'invoice_date' END,
               CASE WHEN quantity IS NOT NULL AND TRY_CAST(round(quantity) AS BIGINT) IS NULL THEN 'quantity' END,
               CASE WHEN user_id IS NOT NULL AND TRY_CAST(round(user_id) AS BIGINT) IS NULL THEN 'user_id' END
           ], lambda x: x IS NOT NULL)) AS failed_columns
    FROM staged_user_events
) checked
WHERE len(failed_columns) > 0
