-- Per buying customer: tenure days, orders, spend, mean order value, days since the last order to 2026-01-01.
WITH per AS (
  SELECT i.customer_id, c.first_name || ' ' || c.last_name AS customer,
         date_diff('day', CAST(MIN(i.invoice_date) AS DATE), CAST(MAX(i.invoice_date) AS DATE)) AS tenure_days,
         COUNT(*) AS purchase_frequency, SUM(i.total) AS total_spent,
         CAST(MAX(i.invoice_date) AS DATE) AS last_day
  FROM invoice i JOIN store_customer c ON i.customer_id = c.customer_id
  GROUP BY i.customer_id, c.first_name, c.last_name
)
SELECT customer_id, customer, CAST(tenure_days AS INTEGER) AS tenure_days, purchase_frequency,
       CAST(total_spent AS DECIMAL(38,2)) AS total_spent,
       CAST(((2 * CAST(total_spent * 100 AS HUGEINT) + purchase_frequency) // (2 * purchase_frequency)) / 100
            AS DECIMAL(38,2)) AS avg_order_value,
       CAST(date_diff('day', last_day, DATE '2026-01-01') AS INTEGER) AS days_since_last_purchase
FROM per
ORDER BY days_since_last_purchase DESC
