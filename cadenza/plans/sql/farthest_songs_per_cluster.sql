-- uses: lyrics
SELECT cluster_id, order_by, rank, track_id, distance FROM ranked_songs
