-- uses: userclusters
WITH fresh AS (
  SELECT s.user_idx, s.artist_idx,
         row_number() OVER (PARTITION BY s.user_idx ORDER BY s.score DESC, s.artist_idx)::INTEGER AS position
  FROM scores s ANTI JOIN rated r ON r.user_idx = s.user_idx AND r.artist_idx = s.artist_idx
  QUALIFY position <= 10),
signature AS (
  SELECT artist, song_id FROM (
    SELECT s.artist, p.song_id, sum(p.play_count) AS plays
    FROM plays p JOIN songs s ON p.song_id = s.song_id GROUP BY s.artist, p.song_id)
  QUALIFY row_number() OVER (PARTITION BY artist ORDER BY plays DESC, song_id) = 1)
SELECT ui.key AS user_id, f.position, ai.key AS artist, g.song_id,
       (SELECT min(s.track_id) FROM songs s WHERE s.song_id = g.song_id AND s.artist = g.artist) AS track_id
FROM fresh f JOIN idx ui ON ui.kind = 'user' AND ui.idx = f.user_idx
             JOIN idx ai ON ai.kind = 'artist' AND ai.idx = f.artist_idx
             JOIN signature g ON g.artist = ai.key
