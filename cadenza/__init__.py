"""cadenza: a Spark-native listening-data recommender.

The package turns raw song catalogs, taste-profile play counts, bag-of-words
lyrics and recommendation request logs into DataFrames, builds listener and
song features, segments both with k-means, fits one implicit-feedback ALS
model per listener segment and answers recommendation requests in batch or
through Structured Streaming.

Every operator is a function from DataFrames to DataFrames; the jobs in
``cadenza.plans`` wire them to tables on disk.
"""

__all__ = ["session"]
