-- uses: lyrics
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
  FROM marked),
sess AS (
  SELECT user_name, min(clicked_at) AS session_start, list(DISTINCT track_id) AS tracks
  FROM numbered GROUP BY user_name, sid),
pool AS (
  SELECT s.user_name, s.session_start, k.track_id, k.word_id, k.word_class, k.word_count
  FROM sess s, LATERAL (SELECT unnest(s.tracks) AS track_id) t
  JOIN kept k ON k.track_id = t.track_id),
top AS (
  SELECT user_name, session_start, word_class, word_id,
         row_number() OVER (PARTITION BY user_name, session_start, word_class
                            ORDER BY word_count DESC, word_id, track_id) AS rank
  FROM pool QUALIFY rank <= 2),
vec AS (
  SELECT user_name, session_start,
         [coalesce(max(CASE WHEN word_class = 'Adjective' AND rank = 1 THEN word_id END), 0),
          coalesce(max(CASE WHEN word_class = 'Adjective' AND rank = 2 THEN word_id END), 0),
          coalesce(max(CASE WHEN word_class = 'Adverb' AND rank = 1 THEN word_id END), 0),
          coalesce(max(CASE WHEN word_class = 'Adverb' AND rank = 2 THEN word_id END), 0),
          coalesce(max(CASE WHEN word_class = 'Verb' AND rank = 1 THEN word_id END), 0),
          coalesce(max(CASE WHEN word_class = 'Verb' AND rank = 2 THEN word_id END), 0)
         ]::DOUBLE[] AS features
  FROM top GROUP BY user_name, session_start),
near AS (
  SELECT user_name, session_start, cluster_id FROM (
    SELECT v.user_name, v.session_start, c.cluster_id,
           list_sum(list_transform(list_zip(v.features, c.center), lambda x: (x[1] - x[2]) ^ 2)) AS d2
    FROM vec v CROSS JOIN scentres c)
  QUALIFY row_number() OVER (PARTITION BY user_name, session_start ORDER BY d2, cluster_id) = 1)
SELECT n.user_name, n.session_start, r.rank, r.track_id, r.distance
FROM near n JOIN ranked_songs r ON r.cluster_id = n.cluster_id AND r.order_by = 'farthest'
