-- Top 10 (track, artist, genre) name triples by header sales billed to USA.
WITH groups AS (
  SELECT t.name AS track_name, ar.name AS artist_name, g.name AS genre_name,
         CAST(SUM(i.total) AS DECIMAL(38,2)) AS total_sales
  FROM invoice_line il
  JOIN invoice i ON il.invoice_id = i.invoice_id
  JOIN track t ON il.track_id = t.track_id
  JOIN album al ON t.album_id = al.album_id
  JOIN artist ar ON al.artist_id = ar.artist_id
  JOIN genre g ON t.genre_id = g.genre_id
  WHERE i.billing_country = 'USA'
  GROUP BY t.name, ar.name, g.name
)
SELECT track_name, artist_name, genre_name, total_sales,
       CAST(RANK() OVER (ORDER BY total_sales DESC NULLS LAST) AS INTEGER) AS sales_rank
FROM groups
ORDER BY total_sales DESC NULLS LAST, track_name ASC NULLS FIRST,
         artist_name ASC NULLS FIRST, genre_name ASC NULLS FIRST
LIMIT 10
