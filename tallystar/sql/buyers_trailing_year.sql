WITH bought AS (
    SELECT date_trunc('month', event_date)::DATE AS bought_in, user_id FROM ({typed_fact}) f WHERE event_date IS NOT NULL
), months AS (
    SELECT unnest(generate_series(min(bought_in)::TIMESTAMP, max(bought_in)::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS month FROM bought
)
SELECT CAST(year(m.month) AS INTEGER) AS year, CAST(month(m.month) AS INTEGER) AS month, count(DISTINCT user_id) AS buyers
FROM months m LEFT JOIN bought ON bought_in BETWEEN m.month - INTERVAL 11 MONTH AND m.month GROUP BY m.month
