-- Buyers per month of the event date, those with two or more distinct orders that month, and their share.
SELECT year, month, count(*) AS buyers,
       count(*) FILTER (WHERE orders >= 2) AS repeat_buyers,
       (count(*) FILTER (WHERE orders >= 2))::DOUBLE / count(*) AS repeat_rate
FROM (
    SELECT CAST(year(event_date) AS INTEGER) AS year, CAST(month(event_date) AS INTEGER) AS month,
           user_id, count(DISTINCT invoice_id) AS orders
    FROM ({typed_fact}) fact
    WHERE event_date IS NOT NULL AND user_id IS NOT NULL AND invoice_id IS NOT NULL
    GROUP BY 1, 2, user_id
) per_user
GROUP BY year, month
