"""tickersift: Spark-native cleaning, profiling, featurising and classification of market posts.

The package labels short market posts as Bearish (0), Bullish (1) or Neutral (2). Every step is a
DataFrame operator or a ``pyspark.ml`` stage, so the work runs on the cluster:

* ``sources``   explicit-schema readers, corpus views, word resources and sinks
* ``functions`` Column -> Column text steps and array/vector helpers
* ``operators`` DataFrame -> DataFrame jobs: profiles, splits, features, similarity, models, votes, metrics
* ``plans``     the named jobs, each a function of ``(spark, data_dir)``
* ``streaming`` Structured Streaming ingest and voting
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
