-- uses: requests
SELECT msg_offset, kind, user_id, items,
       CASE WHEN kind IS NULL THEN 'unknown_topic' END AS reject_reason
FROM routed
