-- uses: songs
SELECT artist,
       list({'track_id': track_id, 'song_id': song_id, 'title': title}
            ORDER BY track_id, song_id, title) AS songs
FROM songs GROUP BY artist
