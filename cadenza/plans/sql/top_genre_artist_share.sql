-- Best (genre, artist) name pair by header sales billed to USA, with its share.
WITH country_lines AS (
  SELECT il.track_id, i.total
  FROM invoice_line il JOIN invoice i ON il.invoice_id = i.invoice_id
  WHERE i.billing_country = 'USA'
), groups AS (
  SELECT g.name AS genre, ar.name AS artist, CAST(SUM(cl.total) AS DECIMAL(38,2)) AS genre_sales
  FROM country_lines cl
  JOIN track t ON cl.track_id = t.track_id
  JOIN genre g ON t.genre_id = g.genre_id
  LEFT JOIN album al ON t.album_id = al.album_id
  LEFT JOIN artist ar ON al.artist_id = ar.artist_id
  GROUP BY g.name, ar.name
), total AS (
  SELECT CAST(SUM(total) AS DECIMAL(38,2)) AS total_sales FROM country_lines
)
SELECT genre, artist, genre_sales, total_sales,
       CAST(ROUND(genre_sales * 100 / NULLIF(total_sales, 0), 2) AS DECIMAL(10,2)) AS percent_sales
FROM groups CROSS JOIN total
ORDER BY genre_sales DESC NULLS LAST, genre ASC NULLS FIRST, artist ASC NULLS FIRST
LIMIT 1
