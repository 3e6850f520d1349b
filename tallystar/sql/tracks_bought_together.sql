WITH baskets AS (
    SELECT DISTINCT invoice_id, track_id FROM ({typed_fact}) f WHERE invoice_id IS NOT NULL AND track_id IS NOT NULL
), held AS (
    SELECT track_id, count(*) AS orders FROM baskets GROUP BY track_id
), pairs AS (
    SELECT a.track_id, b.track_id AS other_track_id, count(*) AS orders_together
    FROM baskets a JOIN baskets b ON a.invoice_id = b.invoice_id AND a.track_id <> b.track_id GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY orders_together DESC, other_track_id) AS rank FROM pairs
)
SELECT r.track_id, rank, other_track_id, orders_together,
       orders_together * (SELECT count(DISTINCT invoice_id) FROM baskets)::DOUBLE / (a.orders * b.orders) AS lift
FROM ranked r JOIN held a ON a.track_id = r.track_id JOIN held b ON b.track_id = other_track_id
WHERE rank <= 10
