WITH sold AS (
  SELECT track_id, sum(total) AS s FROM invoice_line JOIN invoice USING (invoice_id)
  WHERE billing_country = 'USA' GROUP BY track_id
), named AS (
  SELECT g.name AS genre, ar.name AS artist, sum(s) AS genre_sales
  FROM sold JOIN track t USING (track_id) JOIN genre g ON g.genre_id = t.genre_id
  LEFT JOIN album al ON al.album_id = t.album_id LEFT JOIN artist ar ON ar.artist_id = al.artist_id
  GROUP BY ALL
)
SELECT *, dense_rank() OVER (PARTITION BY genre ORDER BY genre_sales DESC NULLS LAST) AS genre_rank FROM named
