-- Per genre (plus one row for tracks without a known genre): catalogue size, means, missing composers, sold tracks.
WITH t AS (
  SELECT t.*, g.genre_id AS gid, t.track_id IN (SELECT track_id FROM invoice_line) AS sold
  FROM track t LEFT JOIN genre g ON t.genre_id = g.genre_id
), per AS (
  SELECT gid, COUNT(*) AS tracks, AVG(milliseconds) / 60000.0 AS avg_minutes,
         AVG(CAST(unit_price AS DOUBLE)) AS avg_price,
         COUNT(*) FILTER (WHERE composer IS NULL) AS no_composer, COUNT(*) FILTER (WHERE sold) AS sold_tracks
  FROM t GROUP BY gid
)
SELECT g.genre_id, g.name, COALESCE(p.tracks, 0) AS tracks, p.avg_minutes, p.avg_price,
       COALESCE(p.no_composer, 0) AS no_composer, COALESCE(p.sold_tracks, 0) AS sold_tracks
FROM genre g LEFT JOIN per p ON g.genre_id = p.gid
UNION ALL
SELECT NULL, NULL, tracks, avg_minutes, avg_price, no_composer, sold_tracks FROM per WHERE gid IS NULL
