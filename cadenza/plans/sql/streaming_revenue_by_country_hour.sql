-- Invoices and revenue per calendar hour of invoice_date and billing country.
SELECT date_trunc('hour', invoice_date) AS window_start, billing_country, COUNT(*) AS invoices,
       CAST(SUM(total) AS DECIMAL(38,2)) AS revenue
FROM invoice GROUP BY 1, 2
