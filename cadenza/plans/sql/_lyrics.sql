vocab AS (
  SELECT (u.pos)::INTEGER AS word_id, u.word
  FROM vocabulary_lines v,
       LATERAL (SELECT unnest(string_split(v.line, ',')) AS word,
                       generate_subscripts(string_split(v.line, ','), 1) AS pos) u
  WHERE u.word <> ''),
lyric_lines AS (
  SELECT row_number() OVER () AS line_id, line,
         CASE WHEN regexp_replace(line, '(,)+\z', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, '(,)+\z', ''), ',') END AS f
  FROM lyrics_lines),
lyric_pairs AS (
  SELECT l.line_id, l.line, l.f[1] AS track_id, p.pair,
         regexp_full_match(p.pair, '[+-]?[0-9]+:[+-]?[0-9]+')
           AND TRY_CAST(split_part(p.pair, ':', 1) AS INTEGER) IS NOT NULL
           AND TRY_CAST(split_part(p.pair, ':', 2) AS INTEGER) IS NOT NULL AS parsed,
         TRY_CAST(split_part(p.pair, ':', 1) AS INTEGER) AS word_id,
         TRY_CAST(split_part(p.pair, ':', 2) AS INTEGER) AS word_count
  FROM lyric_lines l, LATERAL (SELECT unnest(l.f[3:]) AS pair) p
  WHERE len(l.f) > 2),
lyric_judged AS (
  SELECT lp.*, max(CASE WHEN NOT lp.parsed THEN 2
                        WHEN lp.word_id NOT IN (SELECT word_id FROM vocab) THEN 1 ELSE 0 END)
                 OVER (PARTITION BY lp.line_id) AS bad
  FROM lyric_pairs lp),
lyrics AS (SELECT track_id, word_id, word_count FROM lyric_judged WHERE bad = 0),
lyric_rejects AS (
  SELECT DISTINCT line_id, line AS raw, CASE WHEN bad = 2 THEN 'bad_pair' ELSE 'unknown_word' END AS reason
  FROM lyric_judged WHERE bad > 0),
word_tags AS (
  SELECT v.word_id, v.word,
         CASE WHEN len(x.tags) > 0 THEN x.tags[1] END AS tag
  FROM vocab v LEFT JOIN pos_lexicon x ON x.word = v.word),
tagged AS (
  SELECT l.track_id, l.word_id, l.word_count, t.tag
  FROM lyrics l LEFT JOIN word_tags t ON l.word_id = t.word_id),
kept AS (
  SELECT track_id, word_id, word_count,
         CASE WHEN tag IN ('JJ', 'JJR', 'JJS', 'WRB') THEN 'Adjective'
              WHEN tag IN ('RB', 'RBR', 'RBS') THEN 'Adverb' ELSE 'Verb' END AS word_class
  FROM tagged WHERE tag IN ('JJ', 'JJR', 'JJS', 'WRB', 'RB', 'RBR', 'RBS', 'VB')),
top2 AS (
  SELECT track_id, word_class, word_id, word_count,
         row_number() OVER (PARTITION BY track_id, word_class
                            ORDER BY word_count DESC, word_id) AS rank
  FROM kept QUALIFY rank <= 2),
svec AS (
  SELECT track_id,
         [max(CASE WHEN word_class = 'Adjective' AND rank = 1 THEN word_id END),
          coalesce(max(CASE WHEN word_class = 'Adjective' AND rank = 2 THEN word_id END), 0),
          max(CASE WHEN word_class = 'Adverb' AND rank = 1 THEN word_id END),
          coalesce(max(CASE WHEN word_class = 'Adverb' AND rank = 2 THEN word_id END), 0),
          max(CASE WHEN word_class = 'Verb' AND rank = 1 THEN word_id END),
          coalesce(max(CASE WHEN word_class = 'Verb' AND rank = 2 THEN word_id END), 0)
         ]::DOUBLE[] AS features
  FROM top2 GROUP BY track_id
  HAVING count(DISTINCT word_class) = 3),
scentres AS (
  SELECT (row_number() OVER (ORDER BY first_track) - 1)::INTEGER AS cluster_id, features AS center
  FROM (SELECT features, min(track_id) AS first_track FROM svec GROUP BY features)
  QUALIFY cluster_id < 28),
sassign AS (
  SELECT track_id, cluster_id, sqrt(d2) AS distance, d2 FROM (
    SELECT s.track_id, c.cluster_id,
           list_sum(list_transform(list_zip(s.features, c.center), lambda x: (x[1] - x[2]) ^ 2)) AS d2
    FROM svec s CROSS JOIN scentres c)
  QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY d2, cluster_id) = 1),
ranked_songs AS (
  SELECT cluster_id, 'farthest' AS order_by,
         row_number() OVER (PARTITION BY cluster_id ORDER BY distance DESC, track_id)::INTEGER AS rank,
         track_id, distance
  FROM sassign QUALIFY rank <= 10
  UNION ALL
  SELECT cluster_id, 'nearest',
         row_number() OVER (PARTITION BY cluster_id ORDER BY distance, track_id)::INTEGER AS rank,
         track_id, distance
  FROM sassign QUALIFY rank <= 10)
