-- uses: plays
SELECT user_id, song_id, play_count FROM plays
