"""A retail sales warehouse on Spark.

Modules:

* ``sources``   - reading raw Parquet tables, writing tables and views, versioned state
* ``operators`` - DataFrame-in, DataFrame-out building blocks: staging, metric models,
  checks, analytics, type 2 history, builders, baskets, sketches, identities, predictions
* ``plans``     - multi-step jobs that write: the warehouse build, quality tables,
  incremental tables
* ``streaming`` - Structured Streaming jobs over landed files
* ``functions`` - column expressions for money, dates, text and seeded draws
* ``jobs``      - one function per job, taking a session and the folder of raw tables
"""
