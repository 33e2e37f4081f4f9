-- uses: requests
WITH fresh AS (
  SELECT ui.key AS user_id, ai.key AS artist,
         row_number() OVER (PARTITION BY s.user_idx ORDER BY s.score DESC, s.artist_idx) AS rank
  FROM scores s JOIN idx ui ON ui.kind = 'user' AND ui.idx = s.user_idx
                JOIN idx ai ON ai.kind = 'artist' AND ai.idx = s.artist_idx
                ANTI JOIN rated r ON r.user_idx = s.user_idx AND r.artist_idx = s.artist_idx
  QUALIFY rank <= 5)
SELECT e.msg_offset, e.user_id, count(*)::INTEGER AS answered, count(ua.artist)::INTEGER AS repeated,
       coalesce((SELECT list(f.artist ORDER BY f.rank) FROM fresh f WHERE f.user_id = e.user_id), []) AS new_artists
FROM existing_answers e LEFT JOIN ua ON ua.user_id = e.user_id AND ua.artist = e.artist
GROUP BY e.msg_offset, e.user_id
