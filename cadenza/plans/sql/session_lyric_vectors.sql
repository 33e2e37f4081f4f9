-- uses: requests
SELECT msg_offset, features FROM session_vec
