-- uses: requests
SELECT msg_offset, user_id, cluster_id, rank, artist, score
FROM seed_answers WHERE kind = 'cold_start'
