"""cadenza: a Spark-native engine for the batch and serving jobs of a music recommender.

From a track catalogue and a play log it cleans and profiles the data, splits it by time,
computes popularity, trend and user features, generates candidates with implicit ALS and
BM25 genre similarity, re-ranks them with gradient-boosted trees, measures precision,
recall, coverage and novelty, and blends offline lists with lists driven by a stream of
recent plays. Every step is a DataFrame, MLlib or Structured Streaming job.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
