-- uses: ua
SELECT 'userartist' AS collection, user_id AS doc_key,
       string_agg(replace(replace(replace(replace(replace(artist, '&', '&amp;'), '<', '&lt;'),
                  '>', '&gt;'), '"', '&quot;'), '''', '&apos;'), '<SEP>' ORDER BY artist) AS doc_value
FROM eligible GROUP BY user_id
UNION ALL
SELECT 'artistsong', artist,
       string_agg(
         replace(replace(replace(replace(replace(track_id, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&apos;')
         || '<SONGINFO>' ||
         replace(replace(replace(replace(replace(song_id, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&apos;')
         || '<SONGINFO>' ||
         replace(replace(replace(replace(replace(title, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&apos;'),
         '<SEP>' ORDER BY track_id, song_id, title)
FROM songs GROUP BY artist
