-- uses: userclusters, lyrics
SELECT 'existing' AS kind, ua.cluster_id, ui.key AS lookup_key, ta.rank::INTEGER AS rank, ai.key AS item, ta.score
FROM ta JOIN idx ui ON ui.kind = 'user' AND ui.idx = ta.user_idx
        JOIN idx ai ON ai.kind = 'artist' AND ai.idx = ta.artist_idx
        JOIN uassign ua ON ua.user_id = ui.key
UNION ALL
SELECT 'seed', cluster_id, seed, rank, artist, score FROM expand
UNION ALL
SELECT 'songs', cluster_id, '', rank, track_id, distance FROM ranked_songs WHERE order_by = 'farthest'
