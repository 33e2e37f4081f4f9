-- uses: lyrics
SELECT word_id, word FROM vocab
