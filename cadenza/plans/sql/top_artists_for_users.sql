-- uses: userclusters
SELECT ui.key AS user_id, ta.rank::INTEGER AS rank, ai.key AS artist, ta.score
FROM ta JOIN idx ui ON ui.kind = 'user' AND ui.idx = ta.user_idx
        JOIN idx ai ON ai.kind = 'artist' AND ai.idx = ta.artist_idx
