"""boxsift: cut training subsets out of large annotated image datasets with Spark.

The library is a set of ``DataFrame -> DataFrame`` functions (usable with
``df.transform``) plus a few jobs that chain them:

* ``operators``  – selection by category, manifests, dedup, limits, joins,
  positions, user-function application, resumable ledgers, progress metrics.
* ``sources``    – CSV readers/writers for the three job inputs, delimited
  record scans, a blob (one file per row) sink, and URL fetchers.
* ``functions``  – column expressions: URL file names, hosts, status classes,
  human-readable sizes and clock times.
* ``plans``      – the end-to-end dataset build and its resume/restart forms.
* ``streaming``  – Structured Streaming forms of the progress and ledger jobs.
* ``jobs``       – one function per named report, taking ``(spark, root)``
  where ``root`` is a folder of Parquet tables.
"""

__version__ = "0.1.0"
