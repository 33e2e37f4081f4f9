-- uses: requests
SELECT msg_offset, user_id, rank, artist, score FROM existing_answers
