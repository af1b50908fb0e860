"""Batch jobs. Each takes a SparkSession and the input table directory, and returns its result as a DataFrame.

Jobs that also write models, exports or quarantine tables take an `output` directory, which defaults
to a new directory under `spark.checkpoint.dir`. The `*_sql` modules contain DuckDB reference queries
that independently verify the results of the deterministic jobs.
"""
