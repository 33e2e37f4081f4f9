-- uses: lyrics
SELECT track_id, features FROM svec
