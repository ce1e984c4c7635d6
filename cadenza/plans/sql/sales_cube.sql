SELECT concat_ws(',', CASE WHEN grouping(year) = 0 THEN 'year' END, CASE WHEN grouping(country) = 0 THEN 'country' END,
                 CASE WHEN grouping(genre) = 0 THEN 'genre' END, CASE WHEN grouping(media_type) = 0 THEN 'media_type' END) AS dims,
       year, country, genre, media_type, sum(revenue) AS revenue, sum(quantity) AS units, count(DISTINCT customer_id) AS buyers
FROM (
  SELECT year(invoice_date) AS year, billing_country AS country, g.name AS genre, m.name AS media_type,
         l.unit_price * l.quantity AS revenue, quantity, customer_id
  FROM (SELECT DISTINCT * FROM invoice_line) l JOIN invoice USING (invoice_id) LEFT JOIN track t USING (track_id)
  LEFT JOIN genre g ON g.genre_id = t.genre_id LEFT JOIN media_type m ON m.media_type_id = t.media_type_id
)
GROUP BY CUBE (year, country, genre, media_type)
