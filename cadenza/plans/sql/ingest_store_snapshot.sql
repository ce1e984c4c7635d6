-- Row count of every store table as read.
SELECT 'genre' AS table_name, COUNT(*) AS row_count FROM genre
UNION ALL SELECT 'media_type', COUNT(*) FROM media_type
UNION ALL SELECT 'artist', COUNT(*) FROM artist
UNION ALL SELECT 'album', COUNT(*) FROM album
UNION ALL SELECT 'track', COUNT(*) FROM track
UNION ALL SELECT 'playlist', COUNT(*) FROM playlist
UNION ALL SELECT 'playlist_track', COUNT(*) FROM playlist_track
UNION ALL SELECT 'employee', COUNT(*) FROM employee
UNION ALL SELECT 'store_customer', COUNT(*) FROM store_customer
UNION ALL SELECT 'invoice', COUNT(*) FROM invoice
UNION ALL SELECT 'invoice_line', COUNT(*) FROM invoice_line
