-- The staged extract converted to the fact's types, rows that fail to convert left out.
SELECT event_id, user_id, event_type, track_id, album_id, artist_id, unit_price, quantity, total_amount,
       invoice_id, invoice_date, event_date, country, city, session_id, is_trial_user
FROM (
    SELECT
        CAST(event_id AS BIGINT) AS event_id,
        TRY_CAST(round(user_id) AS BIGINT) AS user_id,
        event_type,
        CAST(track_id AS BIGINT) AS track_id,
        TRY_CAST(round(album_id) AS BIGINT) AS album_id,
        TRY_CAST(round(artist_id) AS BIGINT) AS artist_id,
        unit_price,
        TRY_CAST(round(quantity) AS BIGINT) AS quantity,
        total_amount,
        CAST(invoice_id AS BIGINT) AS invoice_id,
        CASE WHEN regexp_full_match(regexp_replace(invoice_date, '^\s+|\s+$', '', 'g'),
                                    '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
             THEN TRY_CAST(regexp_replace(invoice_date, '^\s+|\s+$', '', 'g') AS TIMESTAMP) END AS invoice_date,
        CASE WHEN regexp_full_match(regexp_replace(event_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN TRY_CAST(regexp_replace(event_date, '^\s+|\s+$', '', 'g') AS DATE) END AS event_date,
        country, city, session_id, is_trial_user,
        user_id AS raw_user, album_id AS raw_album, artist_id AS raw_artist, quantity AS raw_quantity,
        invoice_date AS raw_invoice_date, event_date AS raw_event_date
    FROM staged_user_events
) converted
WHERE NOT (raw_user IS NOT NULL AND user_id IS NULL)
  AND NOT (raw_album IS NOT NULL AND album_id IS NULL)
  AND NOT (raw_artist IS NOT NULL AND artist_id IS NULL)
  AND NOT (raw_quantity IS NOT NULL AND quantity IS NULL)
  AND NOT (raw_invoice_date IS NOT NULL AND invoice_date IS NULL)
  AND NOT (raw_event_date IS NOT NULL AND event_date IS NULL)
