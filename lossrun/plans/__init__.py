"""Predefined queries over a directory of input tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output also accept
``output_dir``, which defaults to a new subdirectory of the cluster's shared directory.
"""
