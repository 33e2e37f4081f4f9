-- uses: lyrics
SELECT track_id, word_id, word_count, tag FROM tagged
