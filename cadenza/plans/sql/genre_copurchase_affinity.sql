-- Genre pairs held by the same customers, with the number of such customers and lift.
WITH cg AS (
  SELECT DISTINCT i.customer_id, g.genre_id
  FROM invoice i JOIN invoice_line l ON i.invoice_id = l.invoice_id
  JOIN track t ON l.track_id = t.track_id JOIN genre g ON t.genre_id = g.genre_id
  WHERE i.customer_id IS NOT NULL
), n AS (SELECT COUNT(DISTINCT customer_id) AS n FROM cg
), cnt AS (SELECT genre_id, COUNT(*) AS c FROM cg GROUP BY genre_id
), pairs AS (
  SELECT a.genre_id AS genre_id_1, b.genre_id AS genre_id_2, COUNT(*) AS customers
  FROM cg a JOIN cg b ON a.customer_id = b.customer_id AND a.genre_id < b.genre_id GROUP BY 1, 2
)
SELECT p.genre_id_1, p.genre_id_2, g1.name AS genre_1, g2.name AS genre_2, p.customers,
       p.customers * n.n / (CAST(c1.c AS DOUBLE) * c2.c) AS lift
FROM pairs p JOIN cnt c1 ON p.genre_id_1 = c1.genre_id JOIN cnt c2 ON p.genre_id_2 = c2.genre_id
JOIN genre g1 ON p.genre_id_1 = g1.genre_id JOIN genre g2 ON p.genre_id_2 = g2.genre_id CROSS JOIN n
