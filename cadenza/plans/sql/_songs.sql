catalog_fields AS (
  SELECT line,
         CASE WHEN regexp_replace(line, '(<SEP>)+\z', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, '(<SEP>)+\z', ''), '<SEP>') END AS f
  FROM catalog_lines),
songs AS (
  SELECT f[1] AS track_id, f[2] AS song_id, f[3] AS artist, f[4] AS title
  FROM catalog_fields WHERE len(f) >= 4)
