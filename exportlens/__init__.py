"""exportlens: Spark jobs that load shop CSV exports and report order totals.

A shop drops a customers file and an orders file into dated folders. These jobs
read the files as all-text tables, load them by append or full replace, join
orders to customers on their text Id, drop cancelled orders and total the order
value by gender, or by age bucket when no gender is known. Around that report
sit data-quality profiles, trend tables and streaming ingest of the drop files.

Sub-packages:

* ``functions`` - Column expressions: lenient numerals, ages, buckets, months.
* ``sources``   - CSV drop files, delivery logs, loaded tables, JDBC reads.
* ``sinks``     - catalog loads (append, all-or-nothing replace), JDBC writes.
* ``operators`` - DataFrame to DataFrame steps: filters, joins, aggregates.
* ``plans``     - composed jobs: the report, its checks, trends, folder runs.
* ``streaming`` - Structured Streaming versions of ingest and running totals.
* ``jobs``      - one function per job taking ``(spark, data_dir)``.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming", "jobs"]
