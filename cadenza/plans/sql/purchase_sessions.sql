-- Sessions of each customer's invoices split by pauses of more than 30 minutes.
WITH ordered AS (
  SELECT customer_id, invoice_date, total,
         LAG(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS prev
  FROM invoice WHERE customer_id IS NOT NULL
), flagged AS (
  SELECT *, CASE WHEN prev IS NULL OR invoice_date - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
  FROM ordered
), numbered AS (
  SELECT *, SUM(starts) OVER (PARTITION BY customer_id ORDER BY invoice_date, starts DESC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM flagged
)
SELECT customer_id, MIN(invoice_date) AS session_start, MAX(invoice_date) AS session_end, COUNT(*) AS invoices,
       CAST(SUM(total) AS DECIMAL(38,2)) AS revenue
FROM numbered GROUP BY customer_id, session_no
