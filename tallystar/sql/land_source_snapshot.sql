-- Rows and columns of each landed table for the default run date.
SELECT 'genre' AS table_name, DATE '2026-07-01' AS run_date, (SELECT count(*) FROM genre) AS rows, 2 AS columns
UNION ALL SELECT 'media_type', DATE '2026-07-01', (SELECT count(*) FROM media_type), 2
UNION ALL SELECT 'artist', DATE '2026-07-01', (SELECT count(*) FROM artist), 2
UNION ALL SELECT 'album', DATE '2026-07-01', (SELECT count(*) FROM album), 3
UNION ALL SELECT 'track', DATE '2026-07-01', (SELECT count(*) FROM track), 9
UNION ALL SELECT 'store_customer', DATE '2026-07-01', (SELECT count(*) FROM store_customer), 13
UNION ALL SELECT 'invoice', DATE '2026-07-01', (SELECT count(*) FROM invoice), 8
UNION ALL SELECT 'invoice_line', DATE '2026-07-01', (SELECT count(*) FROM invoice_line), 5
