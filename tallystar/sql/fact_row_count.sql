SELECT count(*) AS rows FROM ({typed_fact}) fact
