-- Artists by id ranked by line revenue over distinct lines, with units, buyers and albums sold.
WITH g AS (
  SELECT ar.artist_id, ar.name AS artist_name, CAST(SUM(l.unit_price * l.quantity) AS DECIMAL(38,2)) AS revenue,
         CAST(SUM(l.quantity) AS BIGINT) AS units, COUNT(DISTINCT i.customer_id) AS buyers,
         COUNT(DISTINCT al.album_id) AS albums_sold
  FROM (SELECT DISTINCT * FROM invoice_line) l
  LEFT JOIN invoice i ON l.invoice_id = i.invoice_id
  JOIN track t ON l.track_id = t.track_id
  JOIN album al ON t.album_id = al.album_id
  JOIN artist ar ON al.artist_id = ar.artist_id
  GROUP BY ar.artist_id, ar.name
)
SELECT *, CAST(RANK() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank FROM g
