-- uses: ua
SELECT kind, key, idx FROM idx
