-- uses: userclusters
SELECT user_idx, artist_idx, rating FROM ratings
