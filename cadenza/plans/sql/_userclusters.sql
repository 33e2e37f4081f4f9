-- uses: ua
ucentres AS (
  SELECT (row_number() OVER (ORDER BY first_user) - 1)::INTEGER AS cluster_id, features AS center
  FROM (SELECT features, min(user_id) AS first_user FROM uvec GROUP BY features)
  QUALIFY cluster_id < 12),
uassign AS (
  SELECT user_id, cluster_id, sqrt(d2) AS distance, d2 FROM (
    SELECT u.user_id, c.cluster_id,
           list_sum(list_transform(list_zip(u.features, c.center), lambda x: (x[1] - x[2]) ^ 2)) AS d2
    FROM uvec u CROSS JOIN ucentres c)
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY d2, cluster_id) = 1),
uclusters AS (
  SELECT a.user_id, a.cluster_id, i.idx::INTEGER AS user_idx
  FROM uassign a JOIN idx i ON i.kind = 'user' AND i.key = a.user_id),
ratings AS (
  SELECT ui.idx::INTEGER AS user_idx, ai.idx::INTEGER AS artist_idx, ua.play_count::DOUBLE AS rating
  FROM ua JOIN idx ui ON ui.kind = 'user' AND ui.key = ua.user_id
          JOIN idx ai ON ai.kind = 'artist' AND ai.key = ua.artist),
rated AS (
  SELECT r.user_idx, r.artist_idx, r.rating, c.cluster_id
  FROM ratings r JOIN uclusters c ON r.user_idx = c.user_idx),
ufac AS (
  SELECT cluster_id, user_idx AS id,
         list_transform(range(1, 11), lambda j: ((user_idx + j) % 7) / 7.0) AS features
  FROM uclusters),
afac AS (
  SELECT cluster_id, id,
         list_transform(range(1, 11), lambda j: ((id * j + cluster_id) % 5) / 5.0) AS features
  FROM (SELECT DISTINCT cluster_id, artist_idx AS id FROM rated)),
scores AS (
  SELECT u.cluster_id, u.id AS user_idx, a.id AS artist_idx,
         list_reduce(list_transform(list_zip(u.features, a.features), lambda x: x[1] * x[2]), lambda p, q: p + q) AS score
  FROM ufac u JOIN afac a ON u.cluster_id = a.cluster_id),
ta AS (
  SELECT cluster_id, user_idx, artist_idx, score,
         row_number() OVER (PARTITION BY user_idx ORDER BY score DESC, artist_idx) AS rank
  FROM scores QUALIFY rank <= 5),
tu AS (
  SELECT cluster_id, artist_idx, user_idx, score,
         row_number() OVER (PARTITION BY cluster_id, artist_idx ORDER BY score DESC, user_idx) AS rank
  FROM scores QUALIFY rank <= 5),
expand AS (
  SELECT cluster_id, seed, artist, score,
         row_number() OVER (PARTITION BY cluster_id, seed ORDER BY score DESC, artist)::INTEGER AS rank
  FROM (
    SELECT tu.cluster_id, si.key AS seed, ci.key AS artist, max(ta.score) AS score
    FROM tu JOIN ta ON tu.user_idx = ta.user_idx
            JOIN idx si ON si.kind = 'artist' AND si.idx = tu.artist_idx
            JOIN idx ci ON ci.kind = 'artist' AND ci.idx = ta.artist_idx
    WHERE ta.artist_idx <> tu.artist_idx
    GROUP BY tu.cluster_id, si.key, ci.key))
