-- Rows each nightly job returns, for the jobs run in order over the raw tables.
SELECT 'ingest_store_snapshot' AS job_name, CAST(11 AS BIGINT) AS row_count
UNION ALL SELECT 'duplicate_audit', 11
UNION ALL SELECT 'null_profile', (SELECT COUNT(*) FROM (
  SELECT column_name FROM (DESCRIBE genre) UNION ALL SELECT column_name FROM (DESCRIBE media_type)
  UNION ALL SELECT column_name FROM (DESCRIBE artist) UNION ALL SELECT column_name FROM (DESCRIBE album)
  UNION ALL SELECT column_name FROM (DESCRIBE track) UNION ALL SELECT column_name FROM (DESCRIBE playlist)
  UNION ALL SELECT column_name FROM (DESCRIBE playlist_track) UNION ALL SELECT column_name FROM (DESCRIBE employee)
  UNION ALL SELECT column_name FROM (DESCRIBE store_customer) UNION ALL SELECT column_name FROM (DESCRIBE invoice)
  UNION ALL SELECT column_name FROM (DESCRIBE invoice_line)))
UNION ALL SELECT 'referential_integrity_audit', 11
UNION ALL SELECT 'repair_defaults_snapshot', 6
UNION ALL SELECT 'top_tracks', LEAST(10, (SELECT COUNT(*) FROM (
  SELECT DISTINCT t.name, ar.name, g.name FROM invoice_line il JOIN invoice i ON il.invoice_id = i.invoice_id
  JOIN track t ON il.track_id = t.track_id JOIN album al ON t.album_id = al.album_id
  JOIN artist ar ON al.artist_id = ar.artist_id JOIN genre g ON t.genre_id = g.genre_id
  WHERE i.billing_country = 'USA')))
UNION ALL SELECT 'customer_geography', (SELECT COUNT(*) FROM (SELECT DISTINCT country, state, city FROM store_customer))
UNION ALL SELECT 'revenue_by_geography', (SELECT COUNT(*) FROM (
  SELECT DISTINCT billing_country, billing_state, billing_city FROM invoice))
UNION ALL SELECT 'top_customers_by_country', (SELECT COUNT(*) FROM (
  SELECT RANK() OVER (PARTITION BY country ORDER BY s DESC NULLS LAST) AS r FROM (
    SELECT c.country, c.first_name, c.last_name, SUM(i.total) AS s
    FROM invoice i JOIN store_customer c ON i.customer_id = c.customer_id GROUP BY 1, 2, 3)) WHERE r <= 5)
UNION ALL SELECT 'purchase_patterns', (SELECT COUNT(*) FROM (
  SELECT i.customer_id FROM invoice i JOIN store_customer c ON i.customer_id = c.customer_id
  GROUP BY i.customer_id HAVING SUM(i.total) > 0))
UNION ALL SELECT 'churn_rate', 1
UNION ALL SELECT 'top_genre_artist_share', LEAST(1, (SELECT COUNT(*) FROM invoice_line il
  JOIN invoice i ON il.invoice_id = i.invoice_id JOIN track t ON il.track_id = t.track_id
  JOIN genre g ON t.genre_id = g.genre_id WHERE i.billing_country = 'USA'))
UNION ALL SELECT 'multi_genre_customers', (SELECT COUNT(*) FROM (
  SELECT i.customer_id FROM invoice i JOIN store_customer c ON i.customer_id = c.customer_id
  JOIN invoice_line il ON i.invoice_id = il.invoice_id JOIN track t ON il.track_id = t.track_id
  JOIN genre g ON t.genre_id = g.genre_id GROUP BY i.customer_id HAVING COUNT(DISTINCT g.genre_id) >= 3))
UNION ALL SELECT 'genre_sales_rank', (SELECT COUNT(DISTINCT g.name) FROM invoice_line il
  JOIN invoice i ON il.invoice_id = i.invoice_id JOIN track t ON il.track_id = t.track_id
  JOIN genre g ON t.genre_id = g.genre_id WHERE i.billing_country = 'USA')
UNION ALL SELECT 'quiet_before_last_purchase', (
  WITH d AS (SELECT i.customer_id, CAST(i.invoice_date AS DATE) AS d FROM invoice i
             JOIN store_customer c ON i.customer_id = c.customer_id),
       s AS (SELECT customer_id, MAX(d) AS last FROM d GROUP BY customer_id)
  SELECT COUNT(*) FROM s WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.customer_id = s.customer_id
    AND d.d BETWEEN CAST(s.last - INTERVAL 3 MONTH AS DATE) AND CAST(s.last - INTERVAL 1 DAY AS DATE)))
UNION ALL SELECT 'top_albums', LEAST(3, (SELECT COUNT(*) FROM (
  SELECT DISTINCT al.title, ar.name, g.name FROM invoice_line il JOIN invoice i ON il.invoice_id = i.invoice_id
  JOIN store_customer c ON i.customer_id = c.customer_id JOIN track t ON il.track_id = t.track_id
  JOIN album al ON t.album_id = al.album_id JOIN artist ar ON al.artist_id = ar.artist_id
  JOIN genre g ON t.genre_id = g.genre_id WHERE c.country = 'USA')))
UNION ALL SELECT 'genre_sales_outside', (SELECT COUNT(*) FROM (
  SELECT DISTINCT g.genre_id, g.name FROM invoice_line il JOIN invoice i ON il.invoice_id = i.invoice_id
  JOIN track t ON il.track_id = t.track_id LEFT JOIN genre g ON t.genre_id = g.genre_id
  WHERE i.billing_country IS NOT NULL AND i.billing_country <> 'USA'))
UNION ALL SELECT 'tenure_segments', (
  WITH p AS (SELECT customer_id, date_diff('month', MIN(invoice_date), MAX(invoice_date))
      - CASE WHEN strftime(MAX(invoice_date), '%d %H:%M:%S.%f') < strftime(MIN(invoice_date), '%d %H:%M:%S.%f')
             THEN 1 ELSE 0 END AS t FROM invoice GROUP BY customer_id)
  SELECT COUNT(DISTINCT t > (SELECT AVG(t) FROM p)) FROM p)
UNION ALL SELECT 'churn_rate_by_country', (SELECT COUNT(DISTINCT country) + MAX(CASE WHEN country IS NULL THEN 1 ELSE 0 END)
  FROM store_customer)
UNION ALL SELECT 'customer_lifetime_value', (SELECT COUNT(DISTINCT i.customer_id) FROM invoice i
  JOIN store_customer c ON i.customer_id = c.customer_id)
UNION ALL SELECT 'country_spend_summary', (SELECT COUNT(DISTINCT c.country) + MAX(CASE WHEN c.country IS NULL THEN 1 ELSE 0 END)
  FROM invoice i JOIN store_customer c ON i.customer_id = c.customer_id
  WHERE i.invoice_id IN (SELECT invoice_id FROM invoice_line))
