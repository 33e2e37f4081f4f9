-- uses: requests
WITH answers AS (
  SELECT msg_offset, rank, artist AS item FROM existing_answers
  UNION ALL
  SELECT msg_offset, rank, artist FROM seed_answers
  UNION ALL
  SELECT msg_offset, rank, track_id FROM song_answers),
packed AS (
  SELECT r.msg_offset, r.request_id, replace(r.topic, 'Request', 'Response') AS topic,
         r.user_id AS msg_key,
         coalesce((SELECT string_agg(a.item, '<SEP>' ORDER BY a.rank) FROM answers a
                   WHERE a.msg_offset = r.msg_offset), '') AS msg_value
  FROM routed r WHERE r.msg_offset NOT IN (SELECT msg_offset FROM rejects))
SELECT msg_offset, request_id, topic, msg_key, msg_value,
       json_object('status', 'OK', 'artist', msg_value)::VARCHAR AS envelope
FROM packed
