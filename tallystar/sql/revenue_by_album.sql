SELECT album_id, CAST(sum(CAST(total_amount AS DECIMAL(18, 6))) AS DOUBLE) AS revenue, count(*) AS events, count(DISTINCT track_id) AS tracks
FROM ({typed_fact}) fact GROUP BY album_id
