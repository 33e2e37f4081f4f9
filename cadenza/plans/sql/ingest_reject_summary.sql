-- uses: songs, plays, lyrics
SELECT source, reason, count(*)::BIGINT AS lines FROM (
  SELECT 'catalog' AS source, 'too_few_fields' AS reason FROM catalog_fields WHERE len(f) < 4
  UNION ALL
  SELECT 'plays', CASE WHEN len(f) < 3 THEN 'too_few_fields' ELSE 'bad_count' END
  FROM play_fields
  WHERE NOT (len(f) >= 3 AND regexp_full_match(f[3], '[+-]?[0-9]+')
             AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL)
  UNION ALL
  SELECT 'lyrics', reason FROM lyric_rejects)
GROUP BY source, reason
