-- Catalogue tracks on no invoice line.
SELECT track_id, name, album_id, genre_id, unit_price FROM track
WHERE track_id NOT IN (SELECT track_id FROM invoice_line)
