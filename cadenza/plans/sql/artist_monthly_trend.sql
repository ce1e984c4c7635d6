-- Line revenue and units per artist per calendar month over distinct lines, with the change on the artist's month before.
WITH lines AS (SELECT DISTINCT * FROM invoice_line),
per AS (
  SELECT al.artist_id, CAST(date_trunc('month', i.invoice_date) AS DATE) AS month,
         SUM(CAST(l.unit_price * l.quantity AS DECIMAL(29,2))) AS revenue, SUM(l.quantity) AS units
  FROM lines l JOIN invoice i ON l.invoice_id = i.invoice_id
  JOIN track t ON l.track_id = t.track_id JOIN album al ON t.album_id = al.album_id
  WHERE al.artist_id IS NOT NULL
  GROUP BY 1, 2
)
SELECT p.artist_id, ar.name AS artist_name, p.month, CAST(p.revenue AS DECIMAL(38,2)) AS revenue,
       CAST(p.units AS BIGINT) AS units, CAST(COALESCE(q.revenue, 0) AS DECIMAL(38,2)) AS prev_revenue,
       CAST(p.revenue - COALESCE(q.revenue, 0) AS DECIMAL(38,2)) AS revenue_change,
       CAST(p.revenue - COALESCE(q.revenue, 0) AS DOUBLE) * 100.0
         / NULLIF(CAST(COALESCE(q.revenue, 0) AS DOUBLE), 0) AS change_pct
FROM per p
LEFT JOIN per q ON p.artist_id = q.artist_id AND p.month = CAST(q.month + INTERVAL 1 MONTH AS DATE)
LEFT JOIN artist ar ON p.artist_id = ar.artist_id
