SELECT track_id, CAST(sum(CAST(total_amount AS DECIMAL(18, 6))) AS DOUBLE) AS total_revenue, count(*) AS total_events FROM ({typed_fact}) fact GROUP BY track_id
