-- uses: requests
SELECT msg_offset, request_id, topic, user_id, items, sent_at, logged_at FROM parsed
