-- Invoices, distinct buyers and revenue per order day and billing country.
SELECT CAST(invoice_date AS DATE) AS day, billing_country, COUNT(*) AS invoices,
       COUNT(DISTINCT customer_id) AS buyers, CAST(COALESCE(SUM(total), 0) AS DECIMAL(38,2)) AS revenue
FROM invoice GROUP BY 1, 2
