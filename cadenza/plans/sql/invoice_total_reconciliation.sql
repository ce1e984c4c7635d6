-- Invoices whose total is NULL, has no lines, or differs from the sum of their distinct lines.
WITH lines AS (
  SELECT invoice_id, CAST(SUM(unit_price * quantity) AS DECIMAL(38,2)) AS line_total, COUNT(*) AS line_count
  FROM (SELECT DISTINCT * FROM invoice_line) GROUP BY invoice_id
)
SELECT i.invoice_id, i.total, l.line_total, COALESCE(l.line_count, 0) AS line_count,
       CAST(i.total - l.line_total AS DECIMAL(38,2)) AS difference
FROM invoice i LEFT JOIN lines l ON i.invoice_id = l.invoice_id
WHERE i.total IS NULL OR l.line_total IS NULL OR i.total <> l.line_total
