-- Every distinct order line with the price charged for its track at the latest earlier moment.
WITH sale AS (
    SELECT DISTINCT l.invoice_line_id, l.track_id, i.invoice_date AS sold_at, l.unit_price
    FROM invoice_line l JOIN invoice i ON l.invoice_id = i.invoice_id
), price AS (
    SELECT track_id, sold_at, arg_max(unit_price, invoice_line_id) AS unit_price FROM sale GROUP BY track_id, sold_at
)
SELECT s.invoice_line_id, s.track_id, s.sold_at, s.unit_price, p.unit_price AS previous_price,
       s.unit_price - p.unit_price AS price_change
FROM sale s ASOF LEFT JOIN price p ON s.track_id = p.track_id AND s.sold_at > p.sold_at
