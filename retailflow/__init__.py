"""Retail and review analytics on Spark.

The package is organised by layer:

* ``sources``   - readers and writers for Parquet, CSV, JSON, JDBC and catalog tables.
* ``functions`` - column expressions: strict text parsers, JSON message codecs.
* ``operators`` - reusable distributed building blocks: dense global numbering,
  exact and approximate quantiles, size-checked joins, the per-item stock fold.
* ``plans``     - DataFrame-to-DataFrame transforms for each workload (review
  warehouse, quality checks, loyalty, catalogue, sensors, shop, messages, clustering).
* ``streaming`` - Structured Streaming jobs for the review topic.
* ``jobs``      - runnable jobs: read the source tables under a root folder,
  run a plan, write its outputs and return the result as a DataFrame.
"""

__version__ = "0.1.0"
