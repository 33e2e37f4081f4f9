-- uses: requests
SELECT a.msg_offset, r.request_id, r.user_id, r.kind, a.rank, a.item, a.score FROM (
  SELECT msg_offset, rank, artist AS item, score FROM existing_answers
  UNION ALL
  SELECT msg_offset, rank, artist, score FROM seed_answers
  UNION ALL
  SELECT msg_offset, rank, track_id, distance FROM song_answers) a
JOIN routed r ON r.msg_offset = a.msg_offset
