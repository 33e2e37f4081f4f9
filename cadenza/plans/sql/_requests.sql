-- uses: userclusters, lyrics
msgs AS (SELECT DISTINCT * FROM request_messages),
parsed AS (
  SELECT msg_offset, request_id, topic,
         CASE WHEN msg_key IS NOT NULL THEN msg_key
              ELSE string_split(msg_value, '<SEP>')[1] END AS user_id,
         CASE WHEN topic = 'ExistingUserRecoRequest' THEN []::VARCHAR[]
              WHEN msg_key IS NOT NULL THEN string_split(msg_value, '<SEP>')
              ELSE string_split(msg_value, '<SEP>')[2:] END AS items,
         sent_at, logged_at
  FROM msgs),
routed AS (
  SELECT *, CASE topic WHEN 'ExistingUserRecoRequest' THEN 'existing'
                       WHEN 'ColdStartRecoRequest' THEN 'cold_start'
                       WHEN 'ArtistforArtistRecoRequest' THEN 'similar'
                       WHEN 'SongRecoRequest' THEN 'songs' END AS kind
  FROM parsed),
ta_named AS (
  SELECT ui.key AS user_id, ta.rank::INTEGER AS rank, ai.key AS artist, ta.score
  FROM ta JOIN idx ui ON ui.kind = 'user' AND ui.idx = ta.user_idx
          JOIN idx ai ON ai.kind = 'artist' AND ai.idx = ta.artist_idx),
existing_answers AS (
  SELECT r.msg_offset, r.user_id, t.rank, t.artist, t.score
  FROM routed r JOIN ta_named t ON t.user_id = r.user_id WHERE r.kind = 'existing'),
seed_reqs AS (SELECT * FROM routed WHERE kind IN ('cold_start', 'similar')),
seed_items AS (
  SELECT s.msg_offset, u.pos, u.item
  FROM seed_reqs s, LATERAL (SELECT unnest(s.items) AS item,
                                    generate_subscripts(s.items, 1) AS pos) u),
seed_judged AS (
  SELECT s.msg_offset, s.kind, s.user_id, s.items, s.logged_at,
         CASE WHEN len(s.items) < 3 THEN 'too_few_seeds'
              WHEN EXISTS (SELECT 1 FROM seed_items i
                           WHERE i.msg_offset = s.msg_offset
                             AND i.item NOT IN (SELECT key FROM idx WHERE kind = 'artist'))
              THEN 'unknown_artist' END AS reason
  FROM seed_reqs s),
seed_vec AS (
  SELECT j.msg_offset, j.kind, j.user_id, j.items, j.logged_at,
         [(SELECT idx FROM idx WHERE kind = 'artist' AND key = j.items[1]),
          (SELECT idx FROM idx WHERE kind = 'artist' AND key = j.items[2]),
          (SELECT idx FROM idx WHERE kind = 'artist' AND key = j.items[3])]::DOUBLE[] AS features
  FROM seed_judged j WHERE j.reason IS NULL),
seed_cluster AS (
  SELECT msg_offset, kind, user_id, items, logged_at, cluster_id FROM (
    SELECT v.*, c.cluster_id,
           list_sum(list_transform(list_zip(v.features, c.center), lambda x: (x[1] - x[2]) ^ 2)) AS d2
    FROM seed_vec v CROSS JOIN ucentres c)
  QUALIFY row_number() OVER (PARTITION BY msg_offset ORDER BY d2, cluster_id) = 1),
seed_cands AS (
  SELECT c.msg_offset, c.kind, c.user_id, c.cluster_id, e.artist, max(e.score) AS score
  FROM seed_cluster c, LATERAL (SELECT unnest(list_distinct(c.items)) AS seed) s
  JOIN expand e ON e.cluster_id = c.cluster_id AND e.seed = s.seed
  GROUP BY c.msg_offset, c.kind, c.user_id, c.cluster_id, e.artist),
seed_answers AS (
  SELECT c.msg_offset, c.kind, c.user_id, c.cluster_id,
         row_number() OVER (PARTITION BY c.msg_offset ORDER BY c.score DESC, c.artist)::INTEGER AS rank,
         c.artist, c.score
  FROM seed_cands c JOIN seed_cluster sc ON sc.msg_offset = c.msg_offset
  WHERE NOT list_contains(sc.items, c.artist)),
song_reqs AS (SELECT * FROM routed WHERE kind = 'songs'),
song_pool AS (
  SELECT r.msg_offset, k.track_id, k.word_id, k.word_class, k.word_count
  FROM song_reqs r, LATERAL (SELECT unnest(list_distinct(r.items)) AS track_id) t
  JOIN kept k ON k.track_id = t.track_id),
song_top AS (
  SELECT msg_offset, word_class, word_id,
         row_number() OVER (PARTITION BY msg_offset, word_class
                            ORDER BY word_count DESC, word_id, track_id) AS rank
  FROM song_pool QUALIFY rank <= 2),
session_vec AS (
  SELECT msg_offset,
         [coalesce(max(CASE WHEN word_class = 'Adjective' AND rank = 1 THEN word_id END), 0),
          coalesce(max(CASE WHEN word_class = 'Adjective' AND rank = 2 THEN word_id END), 0),
          coalesce(max(CASE WHEN word_class = 'Adverb' AND rank = 1 THEN word_id END), 0),
          coalesce(max(CASE WHEN word_class = 'Adverb' AND rank = 2 THEN word_id END), 0),
          coalesce(max(CASE WHEN word_class = 'Verb' AND rank = 1 THEN word_id END), 0),
          coalesce(max(CASE WHEN word_class = 'Verb' AND rank = 2 THEN word_id END), 0)
         ]::DOUBLE[] AS features
  FROM song_top GROUP BY msg_offset),
session_cluster AS (
  SELECT msg_offset, cluster_id FROM (
    SELECT v.msg_offset, c.cluster_id,
           list_sum(list_transform(list_zip(v.features, c.center), lambda x: (x[1] - x[2]) ^ 2)) AS d2
    FROM session_vec v CROSS JOIN scentres c)
  QUALIFY row_number() OVER (PARTITION BY msg_offset ORDER BY d2, cluster_id) = 1),
song_answers AS (
  SELECT s.msg_offset, r.user_id, k.rank, k.track_id, k.distance
  FROM session_cluster s JOIN song_reqs r ON r.msg_offset = s.msg_offset
  JOIN ranked_songs k ON k.cluster_id = s.cluster_id AND k.order_by = 'farthest'),
rejects AS (
  SELECT msg_offset, 'unknown_topic' AS reason FROM routed WHERE kind IS NULL
  UNION ALL
  SELECT msg_offset, 'no_factors' FROM routed
  WHERE kind = 'existing' AND user_id NOT IN (SELECT user_id FROM ta_named)
  UNION ALL
  SELECT msg_offset, reason FROM seed_judged WHERE reason IS NOT NULL
  UNION ALL
  SELECT msg_offset, 'no_lyrics' FROM song_reqs
  WHERE msg_offset NOT IN (SELECT msg_offset FROM session_vec))
