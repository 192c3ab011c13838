"""Batch jobs.

Each job takes a SparkSession and the directory of the raw tables, and returns its result as a DataFrame. Jobs that
also write output do so under ``output_dir``, which defaults to a new directory on shared storage.

Each ``<area>_sql`` module is a DuckDB SQL reference implementation of ``<area>``. The tests compare their results.
"""
