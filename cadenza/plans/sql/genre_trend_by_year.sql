-- Line revenue and units per (year, genre) over distinct lines, rank in the year, change on the year before.
WITH g AS (
  SELECT CAST(year(i.invoice_date) AS INTEGER) AS year, ge.name AS genre,
         CAST(SUM(l.unit_price * l.quantity) AS DECIMAL(38,2)) AS revenue, CAST(SUM(l.quantity) AS BIGINT) AS units
  FROM (SELECT DISTINCT * FROM invoice_line) l
  JOIN invoice i ON l.invoice_id = i.invoice_id
  LEFT JOIN track t ON l.track_id = t.track_id
  LEFT JOIN genre ge ON t.genre_id = ge.genre_id
  GROUP BY 1, 2
)
SELECT a.year, a.genre, a.revenue, a.units,
       CAST(RANK() OVER (PARTITION BY a.year ORDER BY a.revenue DESC NULLS LAST) AS INTEGER) AS year_rank,
       CAST(a.revenue - b.revenue AS DECIMAL(38,2)) AS revenue_change
FROM g a LEFT JOIN g b ON a.genre IS NOT DISTINCT FROM b.genre AND b.year = a.year - 1
