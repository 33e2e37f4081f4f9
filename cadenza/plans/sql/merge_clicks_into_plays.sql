-- uses: songs, plays
WITH clicks AS (
  SELECT DISTINCT click_id, user_name, track_id FROM track_clicks),
both_kinds AS (
  SELECT user_id, song_id, play_count AS played, 0 AS clicked FROM plays
  UNION ALL
  SELECT c.user_name, l.song_id, 0, 1
  FROM clicks c JOIN (SELECT DISTINCT track_id, song_id FROM songs) l ON l.track_id = c.track_id)
SELECT user_id, song_id, sum(played)::BIGINT, sum(clicked)::BIGINT, (sum(played) + sum(clicked))::BIGINT
FROM both_kinds GROUP BY user_id, song_id
