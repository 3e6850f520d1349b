-- The fact loaded from a delivery without the city column.
SELECT * REPLACE (CAST(NULL AS VARCHAR) AS city) FROM ({typed_fact}) fact
