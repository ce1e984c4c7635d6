-- Catalogue-price revenue, units and invoices per genre, billed outside USA.
SELECT g.genre_id, g.name,
       CAST(SUM(t.unit_price * il.quantity) AS DECIMAL(38,2)) AS total_revenue_for_genre,
       CAST(SUM(il.quantity) AS BIGINT) AS total_tracks_sold,
       CAST(COUNT(DISTINCT il.invoice_id) AS BIGINT) AS total_invoices
FROM invoice_line il
JOIN invoice i ON il.invoice_id = i.invoice_id
JOIN track t ON il.track_id = t.track_id
LEFT JOIN genre g ON t.genre_id = g.genre_id
WHERE i.billing_country IS NOT NULL AND i.billing_country <> 'USA'
GROUP BY g.genre_id, g.name
ORDER BY total_revenue_for_genre DESC NULLS LAST
