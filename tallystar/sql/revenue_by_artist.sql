SELECT artist_id, CAST(sum(CAST(total_amount AS DECIMAL(18, 6))) AS DOUBLE) AS revenue, count(*) AS events, count(DISTINCT track_id) AS tracks,
       count(DISTINCT invoice_id) AS orders
FROM ({typed_fact}) fact GROUP BY artist_id
