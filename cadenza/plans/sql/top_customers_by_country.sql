-- Top 5 customer names by invoice revenue within each home country, ties kept.
WITH groups AS (
  SELECT c.country, c.first_name, c.last_name, CAST(SUM(i.total) AS DECIMAL(38,2)) AS total_revenue
  FROM invoice i JOIN store_customer c ON i.customer_id = c.customer_id
  GROUP BY c.country, c.first_name, c.last_name
), ranked AS (
  SELECT *, CAST(RANK() OVER (PARTITION BY country ORDER BY total_revenue DESC NULLS LAST) AS INTEGER)
           AS countrywiserank
  FROM groups
)
SELECT country, first_name || ' ' || last_name AS customer, total_revenue, countrywiserank
FROM ranked WHERE countrywiserank <= 5
ORDER BY country NULLS FIRST, total_revenue DESC NULLS LAST
