-- uses: requests
SELECT j.msg_offset, r.request_id, r.topic, r.user_id, j.reason
FROM rejects j JOIN routed r ON r.msg_offset = j.msg_offset
