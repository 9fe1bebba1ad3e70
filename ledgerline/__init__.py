"""Spark jobs that clean a marketplace's raw order extract into a star schema and analyse it.

Layers:

* ``sources``   -- explicit schemas and readers for the raw extract and the star tables.
* ``functions`` -- column expressions: mixed-format timestamps, money text, category and
  payment-type normalisation, month keys.
* ``operators`` -- reusable DataFrame operators: cleaning steps, distributed global ranking,
  closed-form statistics, data-quality checks.
* ``plans``     -- the star-schema build and every named analysis (RFM, concentration, cohorts,
  delivery, categories, payments, measures, reports).
* ``streaming`` -- incremental order ingestion: batch upsert and a Structured Streaming job.
* ``jobs``      -- one function per runnable query, taking ``(spark, raw_dir)``.
"""

__all__ = ["jobs"]
