-- Kaplan-Meier estimate, per home country, of the chance to buy again within a number of days.
WITH purchases AS (
  SELECT DISTINCT c.country, c.customer_id, CAST(i.invoice_date AS DATE) AS day
  FROM invoice i JOIN store_customer c ON i.customer_id = c.customer_id WHERE i.invoice_date < DATE '2026-01-01'
),
following AS (SELECT country, day, LEAD(day) OVER (PARTITION BY customer_id ORDER BY day) AS next FROM purchases),
waits AS (SELECT country, COALESCE(next, DATE '2026-01-01') - day AS days, next IS NOT NULL AS ended FROM following),
counted AS (
  SELECT country, days, COUNT(*) FILTER (ended) AS returned,
         SUM(COUNT(*)) OVER (PARTITION BY country ORDER BY days DESC) AS at_risk
  FROM waits GROUP BY country, days
)
SELECT country, CAST(days AS INTEGER) AS days, CAST(at_risk AS BIGINT) AS at_risk, returned,
       1 - product(1 - returned / at_risk) OVER (PARTITION BY country ORDER BY days) AS return_probability
FROM counted WHERE returned > 0
