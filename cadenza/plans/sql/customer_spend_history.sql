-- Spend and order count per (customer, billing country, exact invoice timestamp).
SELECT i.customer_id, c.first_name || ' ' || c.last_name AS name, i.billing_country, i.invoice_date,
       CAST(SUM(i.total) AS DECIMAL(38,2)) AS total_spending, COUNT(*) AS num_of_orders
FROM invoice i LEFT JOIN store_customer c ON i.customer_id = c.customer_id
GROUP BY i.customer_id, 2, i.billing_country, i.invoice_date
ORDER BY name NULLS FIRST
