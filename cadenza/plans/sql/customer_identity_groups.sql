-- Customer ids linked, in chains of any length, by a shared email (of the customer or their sign-up) or phone.
WITH RECURSIVE details AS (
  SELECT customer_id, 'e' || lower(trim(email)) AS detail FROM store_customer WHERE trim(email) <> ''
  UNION
  SELECT s.customer_id, 'e' || lower(trim(s.email)) FROM customer_signup s JOIN store_customer USING (customer_id) WHERE trim(s.email) <> ''
  UNION
  SELECT customer_id, 'p' || regexp_replace(phone, '[^0-9]', '', 'g') FROM store_customer
  WHERE regexp_replace(phone, '[^0-9]', '', 'g') NOT IN ('', '00000000000')
),
links AS (SELECT DISTINCT a.customer_id AS x, b.customer_id AS y FROM details a JOIN details b USING (detail)),
reached AS (
  SELECT customer_id AS x, customer_id AS y FROM store_customer
  UNION
  SELECT r.x, l.y FROM reached r JOIN links l ON r.y = l.x
)
SELECT x AS customer_id, MIN(y) AS person_id, COUNT(*) AS accounts FROM reached GROUP BY x
