-- Per home country: customers, buyers, revenue, churn rate (180 days) and best genre by line revenue.
WITH per_cust AS (
  SELECT customer_id, SUM(total) AS spent FROM invoice GROUP BY customer_id
), dated AS (
  SELECT customer_id, CAST(invoice_date AS DATE) AS d,
         ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY CAST(invoice_date AS DATE) DESC) AS rn
  FROM invoice WHERE customer_id IS NOT NULL
), churn AS (
  SELECT customer_id, date_diff('day', MIN(d), MAX(d)) > 180 AS churned
  FROM dated WHERE rn <= 2 GROUP BY customer_id HAVING COUNT(*) = 2
), base AS (
  SELECT c.country, COUNT(*) AS customers, COUNT(p.customer_id) AS buyers,
         CAST(COALESCE(SUM(p.spent), 0) AS DECIMAL(38,2)) AS revenue,
         COUNT(*) FILTER (WHERE ch.churned) AS churned
  FROM store_customer c LEFT JOIN per_cust p ON c.customer_id = p.customer_id
  LEFT JOIN churn ch ON c.customer_id = ch.customer_id
  GROUP BY c.country
), lines AS (
  SELECT c.country, g.genre_id, g.name AS genre, l.unit_price * l.quantity AS rev
  FROM (SELECT DISTINCT * FROM invoice_line) l JOIN invoice i ON l.invoice_id = i.invoice_id
  JOIN store_customer c ON i.customer_id = c.customer_id
  LEFT JOIN track t ON l.track_id = t.track_id LEFT JOIN genre g ON t.genre_id = g.genre_id
), all_rev AS (
  SELECT country, SUM(rev) AS all_rev FROM lines GROUP BY country
), by_genre AS (
  SELECT country, genre_id, genre, SUM(rev) AS grev FROM lines WHERE genre_id IS NOT NULL
  GROUP BY country, genre_id, genre
), best AS (
  SELECT * FROM by_genre
  QUALIFY ROW_NUMBER() OVER (PARTITION BY country ORDER BY grev DESC, genre_id ASC) = 1
)
SELECT b.country, b.customers, b.buyers, b.revenue,
       CAST(((2 * b.churned * 10000 + b.customers) // (2 * b.customers)) / 100.0 AS DECIMAL(10,2)) AS churn_rate,
       x.genre AS top_genre, CAST(x.grev AS DOUBLE) * 100.0 / NULLIF(CAST(a.all_rev AS DOUBLE), 0) AS top_genre_share
FROM base b
LEFT JOIN best x ON b.country IS NOT DISTINCT FROM x.country
LEFT JOIN all_rev a ON b.country IS NOT DISTINCT FROM a.country
