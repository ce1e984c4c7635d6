-- How many values the documented default fills set, per repaired column.
SELECT 'store_customer' AS table_name, 'company' AS column_name, COUNT(*) FILTER (WHERE company IS NULL) AS filled_count FROM store_customer
UNION ALL SELECT 'store_customer', 'state', COUNT(*) FILTER (WHERE state IS NULL) FROM store_customer
UNION ALL SELECT 'store_customer', 'phone', COUNT(*) FILTER (WHERE phone IS NULL) FROM store_customer
UNION ALL SELECT 'store_customer', 'fax', COUNT(*) FILTER (WHERE fax IS NULL) FROM store_customer
UNION ALL SELECT 'track', 'composer', COUNT(*) FILTER (WHERE composer IS NULL) FROM track
UNION ALL SELECT 'album', 'release_year', 0
