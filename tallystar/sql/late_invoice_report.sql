WITH dated AS (
    SELECT InvoiceId, CAST(invoice_ts AS DATE) AS day FROM ({parse_invoice_dates}) d WHERE invoice_ts IS NOT NULL
), judged AS (
    SELECT a.InvoiceId, a.day, coalesce(quantile_disc(b.day, 0.5), a.day) AS entered
    FROM dated a LEFT JOIN dated b ON b.InvoiceId BETWEEN a.InvoiceId - 10 AND a.InvoiceId + 10 AND b.InvoiceId <> a.InvoiceId
    GROUP BY a.InvoiceId, a.day
), amounts AS (
    SELECT InvoiceId, sum(CAST(coalesce(Quantity, 1) * UnitPrice AS DECIMAL(28, 6))) AS amount FROM invoice_line GROUP BY InvoiceId
)
SELECT CAST(year(entered) AS INTEGER) AS year, CAST(month(entered) AS INTEGER) AS month, count(*) AS invoices,
       count(*) FILTER (entered - day > 30) AS late_invoices,
       CAST(coalesce(sum(amount) FILTER (entered - day > 30), 0) AS DOUBLE) AS late_revenue
FROM judged LEFT JOIN amounts USING (InvoiceId) GROUP BY 1, 2
