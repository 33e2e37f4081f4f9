-- uses: ua
SELECT user_id, rank::INTEGER AS rank, artist, play_count FROM top3
