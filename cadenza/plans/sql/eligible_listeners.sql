-- uses: ua
SELECT user_id, artist, play_count FROM eligible
