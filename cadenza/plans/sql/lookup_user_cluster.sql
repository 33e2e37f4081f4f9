-- uses: requests
WITH cur AS (
  SELECT user_id, cluster_id, trained FROM (
    SELECT user_id, cluster_id, true AS trained, 0::BIGINT AS version, NULL::BIGINT AS msg_offset
    FROM uassign
    UNION ALL
    SELECT user_id, cluster_id, false, epoch_us(logged_at), msg_offset
    FROM seed_cluster WHERE kind = 'cold_start')
  QUALIFY row_number() OVER (PARTITION BY user_id
                             ORDER BY trained DESC, version DESC, msg_offset) = 1)
SELECT r.msg_offset, r.user_id, c.cluster_id, c.trained
FROM routed r LEFT JOIN cur c ON c.user_id = r.user_id
WHERE r.kind = 'existing'
