-- Per buying customer: orders, mean days between orders and order value figures.
WITH per AS (
  SELECT i.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
         COUNT(*) AS total_purchases,
         date_diff('day', CAST(MIN(i.invoice_date) AS DATE), CAST(MAX(i.invoice_date) AS DATE)) AS span,
         SUM(i.total) AS total_spent, SUM(i.total) AS s, COUNT(i.total) AS n,
         MAX(i.total) AS max_order_value, MIN(i.total) AS min_order_value
  FROM invoice i JOIN store_customer c ON i.customer_id = c.customer_id
  GROUP BY i.customer_id, c.first_name, c.last_name
)
SELECT customer_id, customer_name, total_purchases,
       CAST(CASE WHEN total_purchases > 1
            THEN ((2 * CAST(span AS HUGEINT) * 10000 + (total_purchases - 1)) // (2 * (total_purchases - 1))) / 10000
            END AS DECIMAL(24,4)) AS avg_days_between_purchases,
       CAST(total_spent AS DECIMAL(38,2)) AS total_spent,
       CAST(((2 * CAST(s * 100 AS HUGEINT) * 10000 + n) // (2 * n)) / 1000000 AS DECIMAL(24,6)) AS avg_order_value,
       max_order_value, min_order_value
FROM per
WHERE total_spent > 0
ORDER BY avg_days_between_purchases ASC NULLS FIRST, total_spent DESC, total_purchases DESC
