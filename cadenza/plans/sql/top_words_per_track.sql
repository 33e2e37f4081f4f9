-- uses: lyrics
SELECT track_id, word_class, rank::INTEGER AS rank, word_id, word_count FROM top2
