"""saleslake: Spark jobs that turn messy retail sales feeds into reliable revenue figures.

The package is a set of ``DataFrame -> DataFrame`` operators composed with
``DataFrame.transform``:

* ``functions``  column expressions: NA tokens, trimming, number, date and label parsing.
* ``operators``  table-level steps: cleaning, validation, keyed upserts, fault injection,
  sampling, sketches and clustering.
* ``sources``    CSV and workbook readers, CSV writers, the stored table and JDBC loads.
* ``plans``      composite jobs: revenue reports, breakdowns, audits and pipelines.
* ``streaming``  Structured Streaming versions of the pipelines.
* ``jobs``       one function per job taking ``(spark, tables_dir)``.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs", "session"]
