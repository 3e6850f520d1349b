-- Every day between the fact's first and last event date.
SELECT CAST(d AS DATE) AS date_key
FROM (SELECT min(event_date) AS lo, max(event_date) AS hi FROM ({typed_fact}) fact) bounds,
     generate_series(CAST(bounds.lo AS TIMESTAMP), CAST(bounds.hi AS TIMESTAMP), INTERVAL 1 DAY) AS days(d)
