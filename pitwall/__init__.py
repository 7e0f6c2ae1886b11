"""pitwall: batch analytics for motor-racing results on Apache Spark.

Raw deliveries (one table per entity) are loaded into typed, timestamped and
partitioned Parquet tables, joined into analysis-ready marts, and summarised
into standings, era-independent scores, rankings and season-by-season trends.
Every job is a composition of DataFrame operations, so Catalyst plans it and
the work is spread over the cluster.

Layout:

* ``pitwall.sources``   - declared raw schemas, readers, catalog layers, sinks
* ``pitwall.functions`` - column expressions shared by the jobs
* ``pitwall.operators`` - reusable DataFrame operators (versioning, ranking, graphs)
* ``pitwall.plans``     - the jobs: ingestion, marts, analyses, data quality
* ``pitwall.streaming`` - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
