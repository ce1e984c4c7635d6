-- Customers with no invoice from 3 months before their last purchase day to the day before it.
WITH dated AS (
  SELECT i.customer_id, CAST(i.invoice_date AS DATE) AS d
  FROM invoice i JOIN store_customer c ON i.customer_id = c.customer_id
), span AS (
  SELECT customer_id, MIN(d) AS first_purchase_date, MAX(d) AS last_purchase_date
  FROM dated GROUP BY customer_id
)
SELECT s.customer_id, c.first_name, c.last_name, s.first_purchase_date, s.last_purchase_date
FROM span s JOIN store_customer c ON s.customer_id = c.customer_id
WHERE NOT EXISTS (
  SELECT 1 FROM dated x
  WHERE x.customer_id = s.customer_id
    AND x.d BETWEEN CAST(s.last_purchase_date - INTERVAL 3 MONTH AS DATE)
                AND CAST(s.last_purchase_date - INTERVAL 1 DAY AS DATE))
ORDER BY s.customer_id
