-- Purchase days followed by more than 180 days without another, once the feed is 240 days past them.
WITH used AS (
  SELECT customer_id, CAST(invoice_date AS DATE) AS day, total FROM invoice
  WHERE customer_id IS NOT NULL AND recorded_at BETWEEN invoice_date AND invoice_date + INTERVAL 60 DAY
),
days AS (SELECT customer_id, day, LEAD(day) OVER (PARTITION BY customer_id ORDER BY day) AS next FROM (SELECT DISTINCT customer_id, day FROM used)),
silent AS (SELECT customer_id, day FROM days WHERE (next IS NULL OR next - day > 180) AND (SELECT MAX(day) FROM used) - day > 240)
SELECT s.customer_id, s.day AS last_purchase_date, COUNT(*) AS purchases, CAST(SUM(u.total) AS DECIMAL(38,2)) AS spent
FROM silent s JOIN used u ON u.customer_id = s.customer_id AND u.day <= s.day GROUP BY 1, 2
