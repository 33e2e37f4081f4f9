-- uses: songs
WITH trimmed AS (
  SELECT track_id, song_id, trim(artist, ' ') AS artist, title, lower(trim(artist, ' ')) AS name FROM songs),
spellings AS (
  SELECT name, artist FROM (SELECT name, artist, count(DISTINCT song_id) AS n FROM trimmed GROUP BY name, artist)
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY n DESC, artist DESC) = 1),
firsts AS (
  SELECT song_id, name, title FROM trimmed
  QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY track_id, artist, title) = 1)
SELECT f.song_id, s.artist, f.title,
       (SELECT list(DISTINCT t.track_id ORDER BY t.track_id) FROM trimmed t WHERE t.song_id = f.song_id) AS tracks
FROM firsts f JOIN spellings s ON s.name = f.name
