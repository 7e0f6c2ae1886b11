"""The jobs: ingestion, marts, analyses and data-quality reports.

Each job has a DataFrame-level function (composable, takes DataFrames and
parameters) and a ``run_*`` entry point taking ``(spark, raw_root)`` that
reads the raw layer and returns the result as a lazy DataFrame.
"""
