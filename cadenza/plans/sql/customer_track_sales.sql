-- Quantity and header sales per (customer full name, track name), every customer included.
SELECT c.first_name || ' ' || c.last_name AS full_name, t.name AS track_name,
       CAST(SUM(il.quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(i.total) AS DECIMAL(38,2)) AS total_sales
FROM store_customer c
LEFT JOIN invoice i ON c.customer_id = i.customer_id
LEFT JOIN invoice_line il ON i.invoice_id = il.invoice_id
LEFT JOIN track t ON il.track_id = t.track_id
GROUP BY 1, 2
ORDER BY total_quantity DESC NULLS LAST
