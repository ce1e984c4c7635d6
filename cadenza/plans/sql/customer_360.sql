-- One profile row per customer: orders, spend, purchase dates, churn flag (180 days), units and genres.
WITH per_inv AS (
  SELECT customer_id, COUNT(*) AS invoices, SUM(total) AS spent,
         MIN(CAST(invoice_date AS DATE)) AS first_purchase, MAX(CAST(invoice_date AS DATE)) AS last_purchase
  FROM invoice GROUP BY customer_id
), dated AS (
  SELECT customer_id, CAST(invoice_date AS DATE) AS d,
         ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY CAST(invoice_date AS DATE) DESC) AS rn
  FROM invoice WHERE customer_id IS NOT NULL
), churn AS (
  SELECT customer_id, date_diff('day', MIN(d), MAX(d)) > 180 AS churned
  FROM dated WHERE rn <= 2 GROUP BY customer_id HAVING COUNT(*) = 2
), per_line AS (
  SELECT i.customer_id, SUM(l.quantity) AS units, COUNT(DISTINCT t.genre_id) AS genres_bought
  FROM (SELECT DISTINCT * FROM invoice_line) l JOIN invoice i ON l.invoice_id = i.invoice_id
  LEFT JOIN track t ON l.track_id = t.track_id
  GROUP BY i.customer_id
)
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS full_name, c.country,
       COALESCE(p.invoices, 0) AS invoices, CAST(COALESCE(p.spent, 0) AS DECIMAL(38,2)) AS total_spent,
       p.first_purchase, p.last_purchase, COALESCE(ch.churned, false) AS churned,
       CAST(COALESCE(pl.units, 0) AS BIGINT) AS units, COALESCE(pl.genres_bought, 0) AS genres_bought
FROM store_customer c
LEFT JOIN per_inv p ON c.customer_id = p.customer_id
LEFT JOIN churn ch ON c.customer_id = ch.customer_id
LEFT JOIN per_line pl ON c.customer_id = pl.customer_id
