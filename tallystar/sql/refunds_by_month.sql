-- Refund lines (negative quantity) per month of the event date.
SELECT CAST(year(event_date) AS INTEGER) AS year, CAST(month(event_date) AS INTEGER) AS month,
       count(*) AS refund_lines,
       CAST(sum(CAST(total_amount AS DECIMAL(18, 6))) AS DOUBLE) AS refunded_amount,
       count(DISTINCT invoice_id) AS orders,
       count(DISTINCT user_id) AS users
FROM ({typed_fact}) fact
WHERE event_date IS NOT NULL AND quantity < 0
GROUP BY 1, 2
