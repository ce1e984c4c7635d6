-- NULL and dangling references for every foreign key between the store tables.
WITH refs AS (
  SELECT 'invoice.customer_id' AS child, 'store_customer' AS parent, c.customer_id AS ref,
         c.customer_id IN (SELECT customer_id FROM store_customer) AS found FROM invoice c
  UNION ALL SELECT 'invoice_line.invoice_id', 'invoice', c.invoice_id,
         c.invoice_id IN (SELECT invoice_id FROM invoice) FROM invoice_line c
  UNION ALL SELECT 'invoice_line.track_id', 'track', c.track_id,
         c.track_id IN (SELECT track_id FROM track) FROM invoice_line c
  UNION ALL SELECT 'track.album_id', 'album', c.album_id,
         c.album_id IN (SELECT album_id FROM album) FROM track c
  UNION ALL SELECT 'track.genre_id', 'genre', c.genre_id,
         c.genre_id IN (SELECT genre_id FROM genre) FROM track c
  UNION ALL SELECT 'track.media_type_id', 'media_type', c.media_type_id,
         c.media_type_id IN (SELECT media_type_id FROM media_type) FROM track c
  UNION ALL SELECT 'album.artist_id', 'artist', c.artist_id,
         c.artist_id IN (SELECT artist_id FROM artist) FROM album c
  UNION ALL SELECT 'playlist_track.playlist_id', 'playlist', c.playlist_id,
         c.playlist_id IN (SELECT playlist_id FROM playlist) FROM playlist_track c
  UNION ALL SELECT 'playlist_track.track_id', 'track', c.track_id,
         c.track_id IN (SELECT track_id FROM track) FROM playlist_track c
  UNION ALL SELECT 'store_customer.support_rep_id', 'employee', c.support_rep_id,
         c.support_rep_id IN (SELECT employee_id FROM employee) FROM store_customer c
  UNION ALL SELECT 'employee.reports_to', 'employee', c.reports_to,
         c.reports_to IN (SELECT employee_id FROM employee) FROM employee c
)
SELECT child, parent, COUNT(*) FILTER (WHERE ref IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE ref IS NOT NULL AND NOT found) AS orphan_rows,
       COUNT(DISTINCT ref) FILTER (WHERE ref IS NOT NULL AND NOT found) AS distinct_orphans
FROM refs GROUP BY child, parent
