"""Predefined jobs that run on a directory of intake tables. Each takes ``(spark, data_dir)``."""
