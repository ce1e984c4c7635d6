-- Track pairs on at least 5 common invoices, with support, confidences and lift.
WITH baskets AS (
  SELECT DISTINCT invoice_id, track_id FROM invoice_line
), n AS (
  SELECT COUNT(DISTINCT invoice_id) AS n FROM baskets
), cnt AS (
  SELECT track_id, COUNT(*) AS c FROM baskets GROUP BY track_id
), pairs AS (
  SELECT a.track_id AS track_a, b.track_id AS track_b, COUNT(*) AS together
  FROM baskets a JOIN baskets b ON a.invoice_id = b.invoice_id AND a.track_id < b.track_id
  GROUP BY 1, 2 HAVING COUNT(*) >= 5
)
SELECT p.track_a, p.track_b, p.together, p.together / n.n AS support, p.together / ca.c AS confidence_ab,
       p.together / cb.c AS confidence_ba, p.together * n.n / (CAST(ca.c AS DOUBLE) * cb.c) AS lift
FROM pairs p JOIN cnt ca ON p.track_a = ca.track_id JOIN cnt cb ON p.track_b = cb.track_id CROSS JOIN n
