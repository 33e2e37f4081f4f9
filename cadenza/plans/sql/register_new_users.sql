-- uses: plays
SELECT user_name, signup_id, signed_up_at, source FROM signups
WHERE user_name NOT IN (SELECT user_id FROM plays)
QUALIFY row_number() OVER (PARTITION BY user_name ORDER BY signed_up_at, signup_id) = 1
