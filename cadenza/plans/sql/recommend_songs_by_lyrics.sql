-- uses: requests
SELECT msg_offset, user_id, rank, track_id, distance FROM song_answers
