-- Values erased in each column with personal data of customers whose last invoice and sign-up were over three years ago.
WITH active AS (
  SELECT customer_id, MAX(t) AS last FROM (
    SELECT customer_id, invoice_date AS t FROM invoice UNION ALL SELECT customer_id, signed_up_at FROM customer_signup) GROUP BY 1
),
gone AS (SELECT DISTINCT c.customer_id FROM store_customer c JOIN active a USING (customer_id) WHERE a.last < DATE '2023-01-01'),
c AS (SELECT * FROM store_customer WHERE customer_id IN (SELECT customer_id FROM gone)),
i AS (SELECT * FROM invoice WHERE customer_id IN (SELECT customer_id FROM gone)),
s AS (SELECT * FROM customer_signup WHERE customer_id IN (SELECT customer_id FROM gone))
SELECT 'store_customer' AS table_name, 'first_name' AS column_name, COUNT(*) FILTER (first_name <> 'Erased') AS erased_values FROM c
UNION ALL SELECT 'store_customer', 'last_name', COUNT(*) FILTER (last_name <> 'Erased') FROM c
UNION ALL SELECT 'store_customer', 'company', COUNT(*) FILTER (company <> 'Erased') FROM c
UNION ALL SELECT 'store_customer', 'address', COUNT(*) FILTER (address <> 'Erased') FROM c
UNION ALL SELECT 'store_customer', 'postal_code', COUNT(*) FILTER (postal_code <> 'Erased') FROM c
UNION ALL SELECT 'store_customer', 'phone', COUNT(*) FILTER (phone <> 'Erased') FROM c
UNION ALL SELECT 'store_customer', 'fax', COUNT(*) FILTER (fax <> 'Erased') FROM c
UNION ALL SELECT 'store_customer', 'email', COUNT(*) FILTER (email <> 'Erased') FROM c
UNION ALL SELECT 'customer_signup', 'email', COUNT(*) FILTER (email <> 'Erased') FROM s
UNION ALL SELECT 'invoice', 'billing_address', COUNT(*) FILTER (billing_address <> 'Erased') FROM i
UNION ALL SELECT 'invoice', 'billing_postal_code', COUNT(*) FILTER (billing_postal_code <> 'Erased') FROM i
