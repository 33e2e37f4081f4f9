-- uses: userclusters, lyrics
WITH uw AS (
  SELECT p.user_id, k.track_id, k.word_id, k.word_class, k.word_count
  FROM plays p JOIN songs s ON p.song_id = s.song_id JOIN kept k ON k.track_id = s.track_id),
lyric_top3 AS (
  SELECT user_id, word_class, word_id,
         row_number() OVER (PARTITION BY user_id, word_class
                            ORDER BY word_count DESC, word_id, track_id) AS rank
  FROM uw QUALIFY rank <= 3),
lvec AS (
  SELECT user_id,
         [max(CASE WHEN word_class = 'Adjective' AND rank = 1 THEN word_id END),
          max(CASE WHEN word_class = 'Adjective' AND rank = 2 THEN word_id END),
          max(CASE WHEN word_class = 'Adjective' AND rank = 3 THEN word_id END),
          max(CASE WHEN word_class = 'Adverb' AND rank = 1 THEN word_id END),
          max(CASE WHEN word_class = 'Adverb' AND rank = 2 THEN word_id END),
          max(CASE WHEN word_class = 'Adverb' AND rank = 3 THEN word_id END),
          max(CASE WHEN word_class = 'Verb' AND rank = 1 THEN word_id END),
          max(CASE WHEN word_class = 'Verb' AND rank = 2 THEN word_id END),
          max(CASE WHEN word_class = 'Verb' AND rank = 3 THEN word_id END)]::DOUBLE[] AS features
  FROM lyric_top3 GROUP BY user_id HAVING count(*) = 9),
lcentres AS (
  SELECT (row_number() OVER (ORDER BY first_user) - 1)::INTEGER AS cluster_id, features AS center
  FROM (SELECT features, min(user_id) AS first_user FROM lvec GROUP BY features)
  QUALIFY cluster_id < 8),
lassign AS (
  SELECT user_id, cluster_id, d2 FROM (
    SELECT v.user_id, c.cluster_id,
           list_sum(list_transform(list_zip(v.features, c.center), lambda x: (x[1] - x[2]) ^ 2)) AS d2
    FROM lvec v CROSS JOIN lcentres c)
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY d2, cluster_id) = 1)
SELECT 'artist_users' AS model, cluster_id, count(*)::BIGINT AS members, sum(d2) AS cost
FROM uassign GROUP BY cluster_id
UNION ALL
SELECT 'songs', cluster_id, count(*)::BIGINT, sum(d2) FROM sassign GROUP BY cluster_id
UNION ALL
SELECT 'lyric_users', cluster_id, count(*)::BIGINT, sum(d2) FROM lassign GROUP BY cluster_id
