-- uses: lyrics
SELECT track_id, word_id, word_count, word_class FROM kept
