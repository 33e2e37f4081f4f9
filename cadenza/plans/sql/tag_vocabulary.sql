-- uses: lyrics
SELECT word_id, word, tag FROM word_tags
