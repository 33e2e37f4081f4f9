-- uses: requests
SELECT r.msg_offset, r.items[1] AS artist,
       (row_number() OVER (PARTITION BY r.msg_offset ORDER BY s.track_id, s.song_id, s.title))::INTEGER AS position,
       s.track_id, s.song_id, s.title
FROM routed r JOIN songs s ON s.artist = r.items[1]
WHERE r.kind = 'similar'
