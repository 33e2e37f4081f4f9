-- uses: ua
SELECT user_id, list_sort(list(artist)) AS artists FROM eligible GROUP BY user_id
