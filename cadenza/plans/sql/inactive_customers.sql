-- Customers whose last purchase day is before 2026-01-01 minus 3 months, or who never bought.
WITH last AS (
  SELECT customer_id, MAX(CAST(invoice_date AS DATE)) AS last_purchase_date FROM invoice GROUP BY customer_id
)
SELECT c.customer_id, c.country, l.last_purchase_date,
       CAST(date_diff('day', l.last_purchase_date, DATE '2026-01-01') AS INTEGER) AS days_inactive
FROM store_customer c LEFT JOIN last l ON c.customer_id = l.customer_id
WHERE l.last_purchase_date IS NULL OR l.last_purchase_date < DATE '2025-10-01'
