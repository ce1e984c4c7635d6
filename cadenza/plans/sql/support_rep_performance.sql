-- Per employee serving customers: customers, buyers, invoices, revenue and its rank.
WITH spend AS (
  SELECT customer_id, COUNT(*) AS invoices, SUM(total) AS spent FROM invoice GROUP BY customer_id
), per AS (
  SELECT c.support_rep_id, COUNT(*) AS customers, COUNT(s.customer_id) AS buyers,
         COALESCE(SUM(s.invoices), 0) AS invoices, CAST(COALESCE(SUM(s.spent), 0) AS DECIMAL(38,2)) AS revenue
  FROM store_customer c LEFT JOIN spend s ON c.customer_id = s.customer_id
  WHERE c.support_rep_id IS NOT NULL GROUP BY c.support_rep_id
)
SELECT e.employee_id, e.first_name, e.last_name, p.customers, p.buyers, CAST(p.invoices AS BIGINT) AS invoices,
       p.revenue, CAST(RANK() OVER (ORDER BY p.revenue DESC) AS INTEGER) AS revenue_rank
FROM per p JOIN employee e ON p.support_rep_id = e.employee_id
