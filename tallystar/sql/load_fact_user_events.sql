-- Rows of the staged extract that convert to the fact's types.
SELECT * FROM ({typed_fact}) fact
