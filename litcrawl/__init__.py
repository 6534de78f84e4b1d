"""litcrawl: landed web pages of a medical-literature crawl turned into tables on Spark.

Subpackages: ``sources`` (schemas, reads, the Parquet store, fetching),
``functions`` (per-row helpers and column expressions), ``operators``
(DataFrame -> DataFrame operators), ``plans`` (jobs over a folder of tables)
and ``streaming`` (Structured Streaming flows).
"""
