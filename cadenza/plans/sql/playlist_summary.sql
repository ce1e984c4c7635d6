-- Per playlist: entries, distinct tracks, repeats, minutes of its known tracks, unknown tracks.
WITH per_pair AS (
  SELECT playlist_id, track_id, COUNT(*) AS n FROM playlist_track GROUP BY playlist_id, track_id
), per AS (
  SELECT pp.playlist_id, SUM(pp.n) AS entries, COUNT(*) AS tracks, SUM(t.milliseconds) AS ms,
         COUNT(*) FILTER (WHERE t.track_id IS NULL) AS unknown_tracks
  FROM per_pair pp LEFT JOIN track t ON pp.track_id = t.track_id GROUP BY pp.playlist_id
)
SELECT p.playlist_id, p.name, COALESCE(x.entries, 0) AS entries, COALESCE(x.tracks, 0) AS tracks,
       COALESCE(x.entries, 0) - COALESCE(x.tracks, 0) AS repeated_entries,
       COALESCE(x.ms, 0) / 60000.0 AS minutes, COALESCE(x.unknown_tracks, 0) AS unknown_tracks
FROM playlist p LEFT JOIN per x ON p.playlist_id = x.playlist_id
