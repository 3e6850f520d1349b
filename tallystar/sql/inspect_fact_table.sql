-- The fact's declared columns and its row count.
SELECT position, column_name, data_type, (SELECT count(*) FROM ({typed_fact}) fact) AS rows
FROM (VALUES (1, 'event_id', 'bigint'), (2, 'user_id', 'bigint'), (3, 'event_type', 'string'),
             (4, 'track_id', 'bigint'), (5, 'album_id', 'bigint'), (6, 'artist_id', 'bigint'),
             (7, 'unit_price', 'double'), (8, 'quantity', 'bigint'), (9, 'total_amount', 'double'),
             (10, 'invoice_id', 'bigint'), (11, 'invoice_date', 'timestamp_ntz'), (12, 'event_date', 'date'),
             (13, 'country', 'string'), (14, 'city', 'string'), (15, 'session_id', 'string'),
             (16, 'is_trial_user', 'boolean')) AS columns(position, column_name, data_type)
