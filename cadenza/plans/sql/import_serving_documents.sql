-- uses: ua
SELECT 'userartist' AS collection, user_id AS doc_key,
       (row_number() OVER (PARTITION BY user_id ORDER BY artist))::INTEGER AS position,
       NULL::VARCHAR AS track_id, NULL::VARCHAR AS song_id, artist AS name
FROM eligible
UNION ALL
SELECT 'artistsong', artist,
       (row_number() OVER (PARTITION BY artist ORDER BY track_id, song_id, title))::INTEGER,
       track_id, song_id, title
FROM songs
