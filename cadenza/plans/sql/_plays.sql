play_fields AS (
  SELECT line,
         CASE WHEN regexp_replace(line, '[^A-Za-z0-9_]+\z', '') = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(line, '[^A-Za-z0-9_]+\z', ''),
                                         '[^A-Za-z0-9_]') END AS f
  FROM play_lines),
plays AS (
  SELECT f[1] AS user_id, f[2] AS song_id, TRY_CAST(f[3] AS INTEGER) AS play_count
  FROM play_fields
  WHERE len(f) >= 3 AND regexp_full_match(f[3], '[+-]?[0-9]+')
    AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL)
