-- Customers, spend, orders, tenure and recency per RFM code (against 2026-01-01) and last-gap churn flag (180 days).
WITH per AS (
  SELECT i.customer_id,
         CAST(date_diff('day', MAX(CAST(i.invoice_date AS DATE)), DATE '2026-01-01') AS INTEGER) AS recency_days,
         COUNT(*) AS frequency, CAST(COALESCE(SUM(i.total), 0) AS DECIMAL(38,2)) AS monetary
  FROM invoice i JOIN store_customer c ON i.customer_id = c.customer_id
  GROUP BY i.customer_id
), ranked AS (
  SELECT *, RANK() OVER (ORDER BY recency_days DESC) AS rr, RANK() OVER (ORDER BY frequency ASC) AS fr,
         RANK() OVER (ORDER BY monetary ASC) AS mr, COUNT(*) OVER () AS n
  FROM per
), rfm AS (
  SELECT customer_id, recency_days, frequency, monetary,
         CAST(1 + (5 * (rr - 1)) // n AS VARCHAR) || CAST(1 + (5 * (fr - 1)) // n AS VARCHAR)
           || CAST(1 + (5 * (mr - 1)) // n AS VARCHAR) AS rfm
  FROM ranked
), dated AS (
  SELECT customer_id, CAST(invoice_date AS DATE) AS d,
         ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY CAST(invoice_date AS DATE) DESC) AS rn
  FROM invoice WHERE customer_id IS NOT NULL
), flags AS (
  SELECT customer_id, date_diff('day', MIN(d), MAX(d)) > 180 AS churned
  FROM dated WHERE rn <= 2 GROUP BY customer_id HAVING COUNT(*) = 2
), tenure AS (
  SELECT customer_id, date_diff('day', CAST(MIN(invoice_date) AS DATE), CAST(MAX(invoice_date) AS DATE)) AS tenure_days
  FROM invoice GROUP BY customer_id
)
SELECT r.rfm, COALESCE(f.churned, FALSE) AS churned, COUNT(*) AS customers,
       CAST(SUM(r.monetary) AS DECIMAL(38,2)) AS total_spent, AVG(CAST(r.monetary AS DOUBLE)) AS avg_spent,
       AVG(r.frequency) AS avg_orders, AVG(t.tenure_days) AS avg_tenure_days, AVG(r.recency_days) AS avg_recency_days
FROM rfm r LEFT JOIN flags f ON r.customer_id = f.customer_id LEFT JOIN tenure t ON r.customer_id = t.customer_id
GROUP BY 1, 2
