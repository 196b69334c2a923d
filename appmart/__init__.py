"""appmart: Spark jobs for app-store catalogue and review analytics.

The package turns raw catalogue scrapes and review files into clean tables,
serving-layer KPIs, dashboard datasets, a star-schema warehouse with a
type-2 developer history and an incremental fact table, and data-quality
reports. Every operator is a ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst plans it and the work runs on executors.

Layout:

* ``appmart.functions``  column expressions (parsing, trimming, rounding, dates)
* ``appmart.sources``    input tables, JSON files, review batch lines, stored tables
* ``appmart.operators``  table-level transformations
* ``appmart.plans``      jobs with the signature ``(spark, data_dir)``
* ``appmart.streaming``  Structured Streaming versions of the landing and KPI jobs
"""

__version__ = "0.1.0"
