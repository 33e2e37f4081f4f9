-- uses: userclusters
SELECT tu.cluster_id, ai.key AS artist, tu.rank::INTEGER AS rank, ui.key AS user_id, tu.score
FROM tu JOIN idx ui ON ui.kind = 'user' AND ui.idx = tu.user_idx
        JOIN idx ai ON ai.kind = 'artist' AND ai.idx = tu.artist_idx
