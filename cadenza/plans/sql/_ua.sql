-- uses: songs, plays
ua AS (
  SELECT p.user_id, s.artist, SUM(p.play_count)::BIGINT AS play_count
  FROM plays p JOIN songs s ON p.song_id = s.song_id
  GROUP BY p.user_id, s.artist),
eligible AS (
  SELECT * FROM ua WHERE user_id IN (
    SELECT user_id FROM ua GROUP BY user_id HAVING count(*) >= 3)),
idx AS (
  SELECT 'user' AS kind, user_id AS key,
         (row_number() OVER (ORDER BY user_id) - 1)::BIGINT AS idx
  FROM (SELECT DISTINCT user_id FROM ua)
  UNION ALL
  SELECT 'artist', artist, (row_number() OVER (ORDER BY artist) - 1)::BIGINT
  FROM (SELECT DISTINCT artist FROM ua)),
top3 AS (
  SELECT user_id, artist, play_count,
         row_number() OVER (PARTITION BY user_id ORDER BY play_count DESC, artist) AS rank
  FROM eligible QUALIFY rank <= 3),
uvec AS (
  SELECT t.user_id,
         [max(CASE WHEN rank = 1 THEN i.idx END)::DOUBLE,
          max(CASE WHEN rank = 2 THEN i.idx END)::DOUBLE,
          max(CASE WHEN rank = 3 THEN i.idx END)::DOUBLE] AS features
  FROM top3 t JOIN idx i ON i.kind = 'artist' AND i.key = t.artist
  GROUP BY t.user_id)
