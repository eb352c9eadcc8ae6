"""wharf: a PySpark library that loads a purchasing data warehouse.

It extracts cleansed, denormalised dimension snapshots and incremental
purchase-order facts, stamps every row with its run, lands run-partitioned
extracts, replaces staging tables atomically, flattens parent-child
hierarchies into edge, level and ancestor-bridge tables, and keeps an
append-only audit trail from which job status, failures and high-water
marks are derived.

Every operator is a DataFrame-to-DataFrame function built from Spark's
built-in expressions, so Catalyst can push filters and projections into the
scans and whole-stage code generation covers the hot paths.

Packages:

- ``functions``: column expressions (text cleansing, rendering, decryption).
- ``operators``: table operators (projection, lookups, hierarchies, audit
  folds, version reduction, profiling, key validation).
- ``sources``: readers and writers (source tables, CSV dialects, landing
  area, versioned staging tables, JDBC).
- ``plans``: entity extracts, loads with marks and logs, and the runnable
  jobs that take ``(spark, source_dir)``.
- ``streaming``: Structured Streaming versions of the event and change feeds.
"""

__version__ = "0.1.0"
