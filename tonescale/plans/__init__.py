"""Batch jobs: the multi-stage pipeline and the reports that run on a directory of tables.

A report job takes `(spark, data_dir)` and returns a DataFrame. Jobs that also write tables accept an
`output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""
