"""postlens: Spark-native analytics for short social posts and labelled reviews.

Three families of jobs, all expressed with DataFrames, Structured Streaming and
Spark ML:

* feed statistics (characters, words, hashtags, authors) per one-second batch
  and per sliding five-minute window, on tables and on streams alike;
* k-means clustering of geo-tagged post lines;
* a linear SVM sentiment classifier over hashed term counts.
"""

__all__ = ["session"]
