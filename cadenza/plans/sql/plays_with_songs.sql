-- uses: songs, plays
SELECT p.user_id, p.song_id, p.play_count, s.track_id, s.artist, s.title
FROM plays p JOIN songs s ON p.song_id = s.song_id
