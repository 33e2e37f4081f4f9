-- uses: userclusters
SELECT cluster_id, seed, rank, artist, score FROM expand
