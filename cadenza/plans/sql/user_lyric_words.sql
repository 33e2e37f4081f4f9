-- uses: songs, plays, lyrics
SELECT p.user_id, p.song_id, s.track_id, p.play_count, k.word_id, k.word_class, k.word_count
FROM plays p JOIN songs s ON p.song_id = s.song_id JOIN kept k ON k.track_id = s.track_id
