SELECT event_date, CAST(sum(CAST(total_amount AS DECIMAL(18, 6))) AS DOUBLE) AS revenue, count(*) AS events FROM ({typed_fact}) fact WHERE event_date IS NOT NULL GROUP BY event_date
