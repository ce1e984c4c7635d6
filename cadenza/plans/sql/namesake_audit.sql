-- Full names held by two or more customer ids.
SELECT first_name || ' ' || last_name AS full_name, COUNT(DISTINCT customer_id) AS customer_count,
       COUNT(DISTINCT country) AS countries
FROM store_customer
WHERE first_name IS NOT NULL AND last_name IS NOT NULL
GROUP BY 1 HAVING COUNT(DISTINCT customer_id) >= 2
