"""Sentiment on trending topics, computed with Spark DataFrames and Structured Streaming.

Subpackages:

* ``functions`` -- column expressions: text cleaning, tokenising, JSON messages, time.
* ``sources``   -- readers and writers: corpus lines, stop words, stored pages, messages, snapshots.
* ``operators`` -- DataFrame operators: Naive Bayes, metrics, windows, record audits, ordering.
* ``plans``     -- whole jobs over a folder of tables, each a function ``(spark, base_dir)``.
* ``streaming`` -- Structured Streaming jobs: consumer, landing, snapshots, streaming scoring.
"""

__version__ = "0.1.0"
