"""Predefined jobs that run on a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write tables, files or models accept an ``output_dir``, which defaults to a new scratch directory.
"""
