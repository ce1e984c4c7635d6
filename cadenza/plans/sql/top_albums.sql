-- Top 3 (album, artist, genre) name triples by header sales to customers living in USA.
WITH groups AS (
  SELECT al.title AS album_name, ar.name AS artist_name, g.name AS genre_name,
         CAST(SUM(i.total) AS DECIMAL(38,2)) AS total_sales,
         CAST(SUM(il.quantity) AS BIGINT) AS total_quantity
  FROM invoice_line il
  JOIN invoice i ON il.invoice_id = i.invoice_id
  JOIN store_customer c ON i.customer_id = c.customer_id
  JOIN track t ON il.track_id = t.track_id
  JOIN album al ON t.album_id = al.album_id
  JOIN artist ar ON al.artist_id = ar.artist_id
  JOIN genre g ON t.genre_id = g.genre_id
  WHERE c.country = 'USA'
  GROUP BY al.title, ar.name, g.name
)
SELECT album_name, artist_name, genre_name, total_sales, total_quantity,
       CAST(ROW_NUMBER() OVER (ORDER BY total_sales DESC NULLS LAST, album_name ASC NULLS FIRST,
                               artist_name ASC NULLS FIRST, genre_name ASC NULLS FIRST) AS INTEGER)
         AS sales_rank
FROM groups
ORDER BY sales_rank
LIMIT 3
