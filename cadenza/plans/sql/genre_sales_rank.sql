-- Genres dense-ranked by header sales billed to USA.
WITH groups AS (
  SELECT g.name AS genre, CAST(SUM(i.total) AS DECIMAL(38,2)) AS total_sales
  FROM invoice_line il
  JOIN invoice i ON il.invoice_id = i.invoice_id
  JOIN track t ON il.track_id = t.track_id
  JOIN genre g ON t.genre_id = g.genre_id
  WHERE i.billing_country = 'USA'
  GROUP BY g.name
)
SELECT genre, total_sales,
       CAST(DENSE_RANK() OVER (ORDER BY total_sales DESC NULLS LAST) AS INTEGER) AS genre_rank
FROM groups
ORDER BY genre_rank
