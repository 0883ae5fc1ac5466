"""touchpay: purchase attribution and conversion-event delivery on Spark.

The package is a set of DataFrame-to-DataFrame operators:

* ``touchpay.functions`` - column expressions (trimming, validation, hashing, time parsing,
  campaign-tag parsing) that stay inside Spark's code generation.
* ``touchpay.operators`` - relational operators: repeat-buyer cohorts, touch runs and
  intervals, the as-of attribution join, event shaping, batching, delivery and reports.
* ``touchpay.sources`` - table binding, the purchase CSV reader, SQL/JDBC sources and the
  shared-folder helpers used for checkpoints, receipts and merged tables.
* ``touchpay.plans`` - end-to-end jobs that take ``(spark, root)`` and return a DataFrame.
* ``touchpay.streaming`` - Structured Streaming versions of the cohort, touch state,
  attribution and replay jobs.
"""

__version__ = "0.1.0"
