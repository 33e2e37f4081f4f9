-- uses: ua
SELECT u.artist, count(*)::BIGINT AS listeners, sum(u.play_count)::BIGINT AS plays,
       (SELECT count(DISTINCT s.song_id) FROM songs s WHERE s.artist = u.artist)::BIGINT AS catalog_songs
FROM ua u GROUP BY u.artist
