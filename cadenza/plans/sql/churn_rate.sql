-- Share of customers whose two latest invoice dates lie more than 180 days apart.
WITH dated AS (
  SELECT i.customer_id, CAST(i.invoice_date AS DATE) AS d,
         ROW_NUMBER() OVER (PARTITION BY i.customer_id ORDER BY CAST(i.invoice_date AS DATE) DESC) AS rn
  FROM invoice i JOIN store_customer c ON i.customer_id = c.customer_id
), pairs AS (
  SELECT customer_id, date_diff('day', MIN(d), MAX(d)) > 180 AS churned
  FROM dated WHERE rn <= 2 GROUP BY customer_id HAVING COUNT(*) = 2
), counts AS (
  SELECT COUNT(*) FILTER (WHERE p.churned) AS churned_customers, COUNT(*) AS total_customers
  FROM store_customer c LEFT JOIN pairs p ON c.customer_id = p.customer_id
)
SELECT churned_customers, total_customers,
       CAST(((2 * churned_customers * 10000 + total_customers) // (2 * total_customers)) / 100.0 AS DECIMAL(10,2))
         AS churn_rate
FROM counts
