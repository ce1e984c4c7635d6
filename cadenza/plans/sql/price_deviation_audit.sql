-- Tracks with lines charged other than the catalogue price.
SELECT t.track_id, t.unit_price AS catalogue_price, COUNT(*) AS deviating_lines,
       MIN(il.unit_price) AS min_charged, MAX(il.unit_price) AS max_charged
FROM invoice_line il JOIN track t ON il.track_id = t.track_id
WHERE il.unit_price <> t.unit_price
GROUP BY t.track_id, t.unit_price
