-- Each genre's percent share of line revenue per billing country, with its rank there.
WITH g AS (
  SELECT i.billing_country AS country, ge.name AS genre,
         CAST(SUM(l.unit_price * l.quantity) AS DECIMAL(38,2)) AS revenue
  FROM (SELECT DISTINCT * FROM invoice_line) l
  JOIN invoice i ON l.invoice_id = i.invoice_id
  LEFT JOIN track t ON l.track_id = t.track_id
  LEFT JOIN genre ge ON t.genre_id = ge.genre_id
  WHERE i.billing_country IS NOT NULL
  GROUP BY 1, 2
)
SELECT country, genre, revenue,
       CAST(revenue AS DOUBLE) * 100.0 / NULLIF(CAST(SUM(revenue) OVER (PARTITION BY country) AS DOUBLE), 0) AS share,
       CAST(RANK() OVER (PARTITION BY country ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS genre_rank
FROM g
