-- The operational tables of the store, each listed once.
SELECT table_name FROM (VALUES ('genre'), ('media_type'), ('artist'), ('album'), ('track'),
                               ('store_customer'), ('invoice'), ('invoice_line')) AS t(table_name)
