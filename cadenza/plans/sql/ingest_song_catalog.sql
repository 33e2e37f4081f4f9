-- uses: songs
SELECT track_id, song_id, artist, title FROM songs
