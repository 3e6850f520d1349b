-- The n fact rows with the smallest event id; copies of a row are identical, so ties do not matter.
SELECT * FROM ({typed_fact}) fact ORDER BY event_id LIMIT 20
