-- uses: lyrics
SELECT track_id, cluster_id, distance FROM sassign
