"""Short-term-rental analytics on Spark.

The package cleans raw listing, availability-calendar and guest-review tables
into typed tables and answers questions about booking demand, seasonal
pricing, hosts, property mix, review volume and review sentiment.  Every
operator is a lazy function from DataFrames to a DataFrame, built from native
Spark expressions so that Catalyst plans it and it runs unchanged on a laptop
or a cluster.

Modules:

- ``functions``  column expressions: flags, prices, strict dates, month names,
  lexicon sentiment scores.
- ``operators``  cleaning steps and the analyses over clean tables.
- ``sources``    raw and clean delimited-file readers and writers, table loading.
- ``plans``      whole jobs: the cleaning job, the end-to-end demand run, and
  one job per analysis that reads a table folder.
- ``streaming``  Structured Streaming forms of the cleaning, booking counts,
  monthly review counts and sentiment labelling.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
