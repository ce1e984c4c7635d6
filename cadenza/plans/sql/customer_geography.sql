-- Customers per (country, state, city); a NULL state reads 'Unknown'.
SELECT city, COALESCE(state, 'Unknown') AS state, country, COUNT(*) AS customer_count
FROM store_customer
GROUP BY city, state, country
ORDER BY country NULLS FIRST
