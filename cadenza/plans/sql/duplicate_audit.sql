-- Rows, distinct whole rows and surplus copies of every store table.
SELECT table_name, row_count, distinct_count, row_count - distinct_count AS duplicate_count FROM (
SELECT 'genre' AS table_name, (SELECT COUNT(*) FROM genre) AS row_count, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM genre)) AS distinct_count
UNION ALL SELECT 'media_type', (SELECT COUNT(*) FROM media_type), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM media_type))
UNION ALL SELECT 'artist', (SELECT COUNT(*) FROM artist), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM artist))
UNION ALL SELECT 'album', (SELECT COUNT(*) FROM album), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM album))
UNION ALL SELECT 'track', (SELECT COUNT(*) FROM track), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM track))
UNION ALL SELECT 'playlist', (SELECT COUNT(*) FROM playlist), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM playlist))
UNION ALL SELECT 'playlist_track', (SELECT COUNT(*) FROM playlist_track), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM playlist_track))
UNION ALL SELECT 'employee', (SELECT COUNT(*) FROM employee), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM employee))
UNION ALL SELECT 'store_customer', (SELECT COUNT(*) FROM store_customer), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM store_customer))
UNION ALL SELECT 'invoice', (SELECT COUNT(*) FROM invoice), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM invoice))
UNION ALL SELECT 'invoice_line', (SELECT COUNT(*) FROM invoice_line), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM invoice_line))
)
