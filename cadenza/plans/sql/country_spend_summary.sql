-- Per home country over invoices with lines: mean lines per invoice, spend, buyers, spend per buyer.
-- Rounding half away from zero is done in exact integer arithmetic (all values are non-negative).
WITH line_counts AS (
  SELECT invoice_id, COUNT(*) AS lines FROM invoice_line GROUP BY invoice_id
), per_country AS (
  SELECT c.country, SUM(lc.lines) AS lines, COUNT(*) AS invoices,
         SUM(i.total) AS total_spent, COUNT(DISTINCT i.customer_id) AS no_of_customers
  FROM invoice i
  JOIN line_counts lc ON i.invoice_id = lc.invoice_id
  JOIN store_customer c ON i.customer_id = c.customer_id
  GROUP BY c.country
)
SELECT country,
       CAST((2 * lines + invoices) // (2 * invoices) AS DECIMAL(38,0)) AS average_tracks_per_customer,
       CAST(total_spent AS DECIMAL(38,2)) AS total_spent,
       no_of_customers,
       CAST(((2 * CAST(total_spent * 100 AS HUGEINT) + no_of_customers) // (2 * no_of_customers)) / 100
            AS DECIMAL(38,2)) AS avg_total_spent
FROM per_country
ORDER BY avg_total_spent DESC NULLS LAST
