"""Predefined queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Queries that also write their results accept an ``output_dir``. If it is omitted, they write to a scratch
directory that is kept until the application exits.
"""
