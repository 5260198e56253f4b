"""tessera: Spark-native clustering and character-level text modelling jobs.

Two job families share one package:

* clustering of measurement records and feature vectors: exact robust
  scaling (median and mean absolute deviation), Manhattan k-means and
  k-means++ seeding, Euclidean k-means, and cluster reports;
* a verse corpus pipeline: ingest and clean raw lines, build a character
  vocabulary, encode, batch and pad training data, fit and score an n-gram
  next-character model, and sample acrostic verse from it.

Every job is a plain ``DataFrame -> DataFrame`` composition of built-in Spark
expressions; Python runs inside tasks only where a step is inherently
sequential per row (sampling a verse one character at a time).
"""

__version__ = "0.1.0"
