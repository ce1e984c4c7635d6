-- Gaps in days between consecutive purchase days of each customer, banded per home country.
WITH days AS (
  SELECT DISTINCT customer_id, CAST(invoice_date AS DATE) AS day FROM invoice WHERE customer_id IS NOT NULL
), gaps AS (
  SELECT customer_id, date_diff('day', LAG(day) OVER (PARTITION BY customer_id ORDER BY day), day) AS gap FROM days
), banded AS (
  SELECT c.country, g.customer_id, g.gap,
         CASE WHEN g.gap >= 366 THEN '366+' WHEN g.gap >= 181 THEN '181-365' WHEN g.gap >= 91 THEN '91-180'
              WHEN g.gap >= 31 THEN '31-90' WHEN g.gap >= 8 THEN '8-30' ELSE '1-7' END AS band,
         CASE WHEN g.gap >= 366 THEN 366 WHEN g.gap >= 181 THEN 181 WHEN g.gap >= 91 THEN 91
              WHEN g.gap >= 31 THEN 31 WHEN g.gap >= 8 THEN 8 ELSE 1 END AS min_days,
         CASE WHEN g.gap >= 366 THEN NULL WHEN g.gap >= 181 THEN 365 WHEN g.gap >= 91 THEN 180
              WHEN g.gap >= 31 THEN 90 WHEN g.gap >= 8 THEN 30 ELSE 7 END AS max_days
  FROM gaps g LEFT JOIN store_customer c ON g.customer_id = c.customer_id
  WHERE g.gap IS NOT NULL
), per AS (
  SELECT country, band, min_days, max_days, COUNT(*) AS intervals, COUNT(DISTINCT customer_id) AS customers,
         AVG(gap) AS mean_days
  FROM banded GROUP BY 1, 2, 3, 4
)
SELECT country, band, min_days, max_days, intervals, customers, mean_days,
       CAST(intervals AS DOUBLE) / SUM(intervals) OVER (PARTITION BY country) * 100.0 AS share_pct
FROM per
