-- Invoice count and revenue per billing (country, state, city).
SELECT billing_country AS country, billing_state AS state, billing_city AS city,
       COUNT(*) AS no_of_invoices, CAST(SUM(total) AS DECIMAL(38,2)) AS total_revenue
FROM invoice
GROUP BY billing_country, billing_state, billing_city
ORDER BY no_of_invoices DESC, total_revenue DESC NULLS LAST
