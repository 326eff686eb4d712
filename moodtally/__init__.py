"""moodtally: short-post sentiment analytics on Spark.

The library cleans a labelled emotion corpus, trains and evaluates a
bag-of-words multinomial Naive Bayes classifier with Spark ML, routes feed
posts to keyword subscriptions, scores them, and keeps per-key class tallies
that survive restarts.  Every job is a DataFrame plan (batch or Structured
Streaming); only model-sized data (vocabulary, label names, class weights)
ever reaches the Spark driver.

Packages:

* ``sources``   -- readers and writers with declared schemas (tables, lines,
  statuses, tally partitions).
* ``functions`` -- column expressions: tokenizer, text cleaning, hash split,
  JSON rendering.
* ``operators`` -- DataFrame-to-DataFrame building blocks (corpus cleaning,
  features, Naive Bayes, metrics, routing, tallies, sketches).
* ``plans``     -- whole jobs that read tables from a folder and return a
  result DataFrame.
* ``streaming`` -- Structured Streaming jobs with checkpoints and idempotent
  sinks.
"""

__version__ = "0.1.0"
