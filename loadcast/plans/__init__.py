"""Batch jobs and reports.

Each job takes a SparkSession and ``data_dir``, the directory of input tables, and returns a DataFrame. Jobs that write
output also accept ``warehouse_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
