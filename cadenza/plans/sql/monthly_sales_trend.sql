-- Invoice revenue, count and buyers per calendar month (empty months included), with change on the month before.
WITH per AS (
  SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, SUM(total) AS revenue, COUNT(*) AS invoices,
         COUNT(DISTINCT customer_id) AS buyers
  FROM invoice GROUP BY 1
), cal AS (
  SELECT CAST(unnest(generate_series(MIN(month), MAX(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM per
), full_months AS (
  SELECT c.month, CAST(COALESCE(p.revenue, 0) AS DECIMAL(38,2)) AS revenue, COALESCE(p.invoices, 0) AS invoices,
         COALESCE(p.buyers, 0) AS buyers
  FROM cal c LEFT JOIN per p ON c.month = p.month
)
SELECT month, revenue, invoices, buyers,
       CAST(revenue - LAG(revenue) OVER (ORDER BY month) AS DECIMAL(38,2)) AS revenue_change,
       CAST(revenue - LAG(revenue) OVER (ORDER BY month) AS DOUBLE) * 100.0
         / NULLIF(CAST(LAG(revenue) OVER (ORDER BY month) AS DOUBLE), 0) AS change_pct
FROM full_months
