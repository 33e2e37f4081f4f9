"""Preparing text corpora for language-model training: search, sharding,
formatting, tokenising, filtering, redaction and near-duplicate detection.

Every operator takes DataFrames and returns DataFrames; ``jobs`` applies
each one to the tables of a data folder."""
