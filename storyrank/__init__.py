"""storyrank: trending-story detection across headline feeds and social posts, on Spark.

Subpackages: ``functions`` (column expressions: text cleaning),
``sources`` (landed tables, topic messages, the snapshot store), ``operators``
(DataFrame-to-DataFrame steps: feeds, cleaning, vectors, similarity,
consolidation, boosting, ranking, de-duplication), ``plans`` (one function per
query over a folder of landed tables) and ``streaming`` (Structured Streaming
jobs that apply the same steps per micro-batch).
"""
