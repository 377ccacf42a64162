"""Batch jobs on the campaign, listing and passenger tables.

Each query takes a SparkSession and the input data directory, and returns a DataFrame. Queries that
write output also take an ``output_dir``, which defaults to a path in the shared directory.
"""
