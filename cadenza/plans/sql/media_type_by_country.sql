-- Line revenue, units and lines per billing country and media type over distinct lines, with the share of the country.
WITH lines AS (SELECT DISTINCT * FROM invoice_line),
per AS (
  SELECT i.billing_country, t.media_type_id, COUNT(*) AS lines, CAST(SUM(l.quantity) AS BIGINT) AS units,
         CAST(SUM(CAST(l.unit_price * l.quantity AS DECIMAL(29,2))) AS DECIMAL(38,2)) AS revenue
  FROM lines l JOIN invoice i ON l.invoice_id = i.invoice_id
  LEFT JOIN track t ON l.track_id = t.track_id
  GROUP BY 1, 2
)
SELECT p.billing_country, p.media_type_id, m.name AS media_type, p.lines, p.units, p.revenue,
       CAST(p.revenue AS DOUBLE) / NULLIF(CAST(SUM(p.revenue) OVER (PARTITION BY p.billing_country) AS DOUBLE), 0)
         * 100.0 AS revenue_share_pct
FROM per p LEFT JOIN media_type m ON p.media_type_id = m.media_type_id
