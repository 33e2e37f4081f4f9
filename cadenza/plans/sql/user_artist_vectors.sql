-- uses: ua
SELECT user_id, features FROM uvec
