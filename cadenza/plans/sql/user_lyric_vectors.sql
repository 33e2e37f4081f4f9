-- uses: songs, plays, lyrics
WITH uw AS (
  SELECT p.user_id, k.track_id, k.word_id, k.word_class, k.word_count
  FROM plays p JOIN songs s ON p.song_id = s.song_id JOIN kept k ON k.track_id = s.track_id),
top3 AS (
  SELECT user_id, word_class, word_id,
         row_number() OVER (PARTITION BY user_id, word_class
                            ORDER BY word_count DESC, word_id, track_id) AS rank
  FROM uw QUALIFY rank <= 3)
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
FROM top3 GROUP BY user_id HAVING count(*) = 9
