SELECT artist_id, CAST(sum(CAST(total_amount AS DECIMAL(18, 6))) AS DOUBLE) AS revenue, count(*) AS events
FROM ({typed_fact}) fact WHERE artist_id IS NOT NULL GROUP BY artist_id
ORDER BY revenue DESC NULLS LAST, artist_id ASC
LIMIT 10
