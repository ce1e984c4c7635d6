-- Per media type: catalogue size, tracks sold, units, line revenue over distinct lines, mean length.
WITH sold AS (
  SELECT track_id, SUM(quantity) AS units, SUM(unit_price * quantity) AS revenue
  FROM (SELECT DISTINCT * FROM invoice_line) GROUP BY track_id
), per AS (
  SELECT t.media_type_id, COUNT(*) AS tracks, COUNT(s.track_id) AS tracks_sold, SUM(s.units) AS units,
         SUM(s.revenue) AS revenue, AVG(t.milliseconds) / 60000.0 AS avg_minutes
  FROM track t LEFT JOIN sold s ON t.track_id = s.track_id GROUP BY t.media_type_id
)
SELECT m.media_type_id, m.name, COALESCE(p.tracks, 0) AS tracks, COALESCE(p.tracks_sold, 0) AS tracks_sold,
       CAST(COALESCE(p.units, 0) AS BIGINT) AS units, CAST(COALESCE(p.revenue, 0) AS DECIMAL(38,2)) AS revenue,
       p.avg_minutes
FROM media_type m LEFT JOIN per p ON m.media_type_id = p.media_type_id
