WITH sales AS (
    SELECT c.SupportRepId AS rep, l.InvoiceId, CAST(coalesce(l.Quantity, 1) * l.UnitPrice AS DECIMAL(28, 6)) AS amount
    FROM invoice_line l LEFT JOIN invoice i USING (InvoiceId) LEFT JOIN store_customer c ON c.CustomerId = i.CustomerId
), reps AS (
    SELECT rep FROM sales UNION SELECT SupportRepId FROM store_customer
)
SELECT r.rep AS support_rep_id, s.FirstName AS first_name, s.LastName AS last_name, s.Title AS title,
       (SELECT count(*) FROM store_customer c WHERE c.SupportRepId IS NOT DISTINCT FROM r.rep) AS customers,
       (SELECT count(DISTINCT InvoiceId) FROM sales x WHERE x.rep IS NOT DISTINCT FROM r.rep) AS orders,
       CAST(coalesce((SELECT sum(amount) FROM sales x WHERE x.rep IS NOT DISTINCT FROM r.rep), 0) AS DOUBLE) AS revenue
FROM reps r LEFT JOIN staff s ON s.StaffId = r.rep
