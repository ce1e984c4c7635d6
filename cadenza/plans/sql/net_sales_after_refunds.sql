WITH lines AS (SELECT DISTINCT * FROM invoice_line), placed AS (
  SELECT invoice_line_id, date_trunc('month', invoice_date)::date AS month, g.name AS genre, l.unit_price * l.quantity AS gross, quantity
  FROM lines l LEFT JOIN invoice USING (invoice_id) LEFT JOIN track t USING (track_id) LEFT JOIN genre g ON g.genre_id = t.genre_id
), entries AS (
  SELECT month, genre, gross, quantity, 0 AS refunded, 0 AS back FROM placed
  UNION ALL
  SELECT month, genre, 0, 0, r.amount, r.quantity FROM refund r LEFT JOIN placed USING (invoice_line_id)
)
SELECT month, genre, sum(gross) AS gross_revenue, sum(quantity) AS units, coalesce(sum(refunded), 0) AS refunded, sum(back) AS units_refunded,
       sum(gross) - coalesce(sum(refunded), 0) AS net_revenue,
       100 * coalesce(sum(refunded), 0)::double / nullif(sum(gross)::double, 0) AS refund_rate
FROM entries GROUP BY month, genre
