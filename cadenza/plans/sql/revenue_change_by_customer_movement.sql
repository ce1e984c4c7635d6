-- Per home country and year: revenue, its change on the year before, and what new, returned, kept and lost customers add to it.
WITH spend AS (
  SELECT c.customer_id, c.country, year(i.invoice_date) AS year, COALESCE(SUM(i.total), 0) AS spent
  FROM invoice i JOIN store_customer c ON i.customer_id = c.customer_id GROUP BY 1, 2, 3
),
years AS (SELECT DISTINCT year FROM spend UNION SELECT DISTINCT year + 1 FROM spend WHERE year < (SELECT MAX(year) FROM spend)),
moves AS (
  SELECT c.country, y.year, n.spent AS now_spent, p.spent AS last_spent,
         EXISTS (SELECT 1 FROM spend e WHERE e.customer_id = c.customer_id AND e.year < y.year) AS known
  FROM (SELECT DISTINCT customer_id, country FROM spend) c CROSS JOIN years y
  LEFT JOIN spend n ON n.customer_id = c.customer_id AND n.year = y.year
  LEFT JOIN spend p ON p.customer_id = c.customer_id AND p.year = y.year - 1
  WHERE n.spent IS NOT NULL OR p.spent IS NOT NULL
)
SELECT country, year, COALESCE(SUM(now_spent), 0) AS revenue, COALESCE(SUM(now_spent), 0) - COALESCE(SUM(last_spent), 0) AS revenue_change,
       COALESCE(SUM(now_spent) FILTER (NOT known), 0) AS new_revenue,
       COALESCE(SUM(now_spent) FILTER (known AND last_spent IS NULL), 0) AS returned_revenue,
       COALESCE(SUM(now_spent - last_spent), 0) AS kept_change,
       COALESCE(SUM(last_spent) FILTER (now_spent IS NULL), 0) AS lost_revenue,
       COUNT(*) FILTER (NOT known) AS new_customers, COUNT(*) FILTER (known AND last_spent IS NULL) AS returned_customers,
       COUNT(*) FILTER (now_spent IS NOT NULL AND last_spent IS NOT NULL) AS kept_customers,
       COUNT(*) FILTER (now_spent IS NULL) AS lost_customers
FROM moves GROUP BY country, year
