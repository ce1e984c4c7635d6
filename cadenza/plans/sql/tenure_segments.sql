-- Buyers split at the mean tenure in whole months (a month counts once its day and time are reached).
WITH per_invoice AS (
  SELECT i.invoice_id, i.customer_id, i.invoice_date, i.total, COUNT(il.invoice_id) AS lines,
         SUM(il.quantity) AS items
  FROM invoice i LEFT JOIN invoice_line il ON i.invoice_id = il.invoice_id
  GROUP BY i.invoice_id, i.customer_id, i.invoice_date, i.total
), per_cust AS (
  SELECT customer_id,
         date_diff('month', MIN(invoice_date), MAX(invoice_date))
           - CASE WHEN strftime(MAX(invoice_date), '%d %H:%M:%S.%f') < strftime(MIN(invoice_date), '%d %H:%M:%S.%f')
                  THEN 1 ELSE 0 END AS tenure,
         SUM(total * GREATEST(lines, 1)) AS sales, SUM(items) AS items
  FROM per_invoice GROUP BY customer_id
), labelled AS (
  SELECT *, CASE WHEN tenure > (SELECT AVG(tenure) FROM per_cust) THEN 'Long-term Customer'
                 ELSE 'Short-term Customer' END AS category
  FROM per_cust
)
SELECT category, CAST(SUM(sales) AS DECIMAL(38,2)) AS total_spending, CAST(SUM(items) AS BIGINT) AS basket_size,
       COUNT(*) AS frequency
FROM labelled GROUP BY category
