-- Per track over distinct lines: line count, units and line revenue.
SELECT track_id, COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(SUM(unit_price * quantity) AS DECIMAL(38,2)) AS revenue
FROM (SELECT DISTINCT * FROM invoice_line) GROUP BY track_id
