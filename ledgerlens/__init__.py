"""ledgerlens: customer and transaction analytics on Spark.

Raw CRM extracts (customers, accounts, transactions) are audited, typed,
aggregated into customer, branch and month KPIs, scored by recency,
frequency and monetary value, and clustered with k-means.  Every step is a
DataFrame transformation, so Catalyst plans and Spark distributes the work.

Layout:

* ``functions``  -- column expressions: text parsing, exact money, UTC dates.
* ``sources``    -- raw table schemas and readers; table publishing and upserts.
* ``operators``  -- DataFrame -> DataFrame building blocks (audits, typing,
  enrichment, KPIs, ranking, segments, reports, clustering).
* ``plans``      -- named jobs over a folder of raw tables: one function per
  report or table build, each taking ``(spark, bronze_dir)``.
* ``streaming``  -- Structured Streaming ingest and incrementally maintained
  gold tables.
"""

__version__ = "0.1.0"
