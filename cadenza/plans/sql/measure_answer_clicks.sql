-- uses: requests
WITH answers AS (
  SELECT r.kind, a.rank, a.item, r.user_id, r.logged_at FROM (
    SELECT msg_offset, rank, artist AS item FROM existing_answers
    UNION ALL
    SELECT msg_offset, rank, artist FROM seed_answers
    UNION ALL
    SELECT msg_offset, rank, track_id FROM song_answers) a
  JOIN routed r ON r.msg_offset = a.msg_offset),
clicks AS (SELECT DISTINCT click_id, user_name, track_id, clicked_at FROM track_clicks),
clicked_items AS (
  SELECT user_name, clicked_at, true AS is_track, track_id AS item FROM clicks
  UNION ALL
  SELECT c.user_name, c.clicked_at, false, s.artist FROM clicks c JOIN songs s ON s.track_id = c.track_id),
judged AS (
  SELECT kind, rank,
         EXISTS (SELECT 1 FROM clicks c WHERE c.user_name = a.user_id AND c.clicked_at > a.logged_at
                   AND c.clicked_at <= a.logged_at + INTERVAL 7 DAY) AS active,
         EXISTS (SELECT 1 FROM clicked_items c WHERE c.user_name = a.user_id AND c.clicked_at > a.logged_at
                   AND c.clicked_at <= a.logged_at + INTERVAL 7 DAY
                   AND c.is_track = (a.kind = 'songs') AND c.item = a.item) AS clicked
  FROM answers a)
SELECT kind, rank, count(*), count(*) FILTER (WHERE active), count(*) FILTER (WHERE clicked)
FROM judged GROUP BY kind, rank
