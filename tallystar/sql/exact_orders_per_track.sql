-- Exact distinct orders per track, which the sketch-based estimate approximates.
SELECT track_id, CAST(count(DISTINCT invoice_id) AS DOUBLE) AS orders FROM ({typed_fact}) fact GROUP BY track_id
