-- Invoices and revenue per (home country, billing country) pair.
SELECT c.country AS home_country, i.billing_country, COUNT(*) AS invoices,
       CAST(SUM(i.total) AS DECIMAL(38,2)) AS revenue, c.country <> i.billing_country AS abroad
FROM invoice i JOIN store_customer c ON i.customer_id = c.customer_id
GROUP BY c.country, i.billing_country
