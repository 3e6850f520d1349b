SELECT CAST(year(event_date) AS INTEGER) AS year, CAST(month(event_date) AS INTEGER) AS month,
       CAST(sum(CAST(total_amount AS DECIMAL(18, 6))) AS DOUBLE) AS revenue, count(*) AS events,
       count(DISTINCT invoice_id) AS orders, count(DISTINCT user_id) AS users
FROM ({typed_fact}) fact WHERE event_date IS NOT NULL GROUP BY 1, 2
