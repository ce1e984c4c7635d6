-- Each customer's most bought track by quantity over distinct lines; ties to the smaller track id.
WITH lines AS (
  SELECT DISTINCT * FROM invoice_line
), per AS (
  SELECT i.customer_id, l.track_id, t.name AS track_name, SUM(l.quantity) AS quantity,
         CAST(SUM(l.unit_price * l.quantity) AS DECIMAL(38,2)) AS line_revenue
  FROM lines l
  JOIN invoice i ON l.invoice_id = i.invoice_id
  JOIN store_customer c ON i.customer_id = c.customer_id
  JOIN track t ON l.track_id = t.track_id
  GROUP BY i.customer_id, l.track_id, t.name
)
SELECT customer_id, track_id, track_name, CAST(quantity AS BIGINT) AS quantity, line_revenue
FROM per
QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY quantity DESC, track_id ASC) = 1
