-- uses: userclusters
SELECT user_idx, artist_idx, rating, cluster_id FROM rated
