"""Predefined jobs, one module per topic.

A job is a function that takes `(spark, data_dir)` and returns its result. Jobs that also write tables, reports
or models accept `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""
