-- The calendar spine with its attributes.
SELECT date_key,
       CAST(year(date_key) AS INTEGER) AS year,
       CAST(month(date_key) AS INTEGER) AS month,
       CAST(day(date_key) AS INTEGER) AS day,
       dayname(date_key) AS day_name,
       strftime(date_key, '%a') AS day_name_short,
       CAST(weekofyear(date_key) AS INTEGER) AS week_of_year,
       monthname(date_key) AS month_name,
       strftime(date_key, '%b') AS month_short,
       dayofweek(date_key) IN (0, 6) AS is_weekend
FROM (SELECT CAST(d AS DATE) AS date_key
FROM (SELECT min(event_date) AS lo, max(event_date) AS hi FROM ({typed_fact}) fact) bounds,
     generate_series(CAST(bounds.lo AS TIMESTAMP), CAST(bounds.hi AS TIMESTAMP), INTERVAL 1 DAY) AS days(d)) spine
ORDER BY date_key
