-- Customers by month of first purchase, and how many of them buy in each later month.
WITH months AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month
  FROM invoice WHERE customer_id IS NOT NULL
), tagged AS (
  SELECT customer_id, month, MIN(month) OVER (PARTITION BY customer_id) AS cohort_month FROM months
), active AS (
  SELECT cohort_month,
         CAST((year(month) * 12 + month(month)) - (year(cohort_month) * 12 + month(cohort_month)) AS INTEGER)
           AS months_since,
         COUNT(*) AS active_customers
  FROM tagged GROUP BY 1, 2
)
SELECT a.cohort_month, a.months_since, a.active_customers, s.active_customers AS cohort_size,
       a.active_customers / s.active_customers AS retention
FROM active a JOIN active s ON a.cohort_month = s.cohort_month AND s.months_since = 0
