"""Whole jobs. Each reads the named tables it needs from a folder and composes operators.

Every job takes ``(spark, tables_dir)`` first; further keyword parameters have defaults.
Jobs that write tables put them in ``out_dir``, by default a fresh folder below the
cluster's shared ``spark.checkpoint.dir``.
"""
