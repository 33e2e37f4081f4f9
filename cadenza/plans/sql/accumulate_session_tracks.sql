WITH clicks AS (
  SELECT DISTINCT * FROM track_clicks WHERE track_id IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN lag(clicked_at) OVER w IS NULL
                   OR epoch_us(clicked_at) - epoch_us(lag(clicked_at) OVER w) >= 1800000000
                 THEN 1 ELSE 0 END AS new_session
  FROM clicks WINDOW w AS (PARTITION BY user_name ORDER BY clicked_at, click_id)),
numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY user_name ORDER BY clicked_at, click_id
                                   ROWS UNBOUNDED PRECEDING) AS sid
  FROM marked)
SELECT user_name, min(clicked_at) AS session_start, max(clicked_at) AS last_click,
       count(*)::INTEGER AS clicks, list(track_id ORDER BY clicked_at, click_id) AS tracks
FROM numbered GROUP BY user_name, sid
