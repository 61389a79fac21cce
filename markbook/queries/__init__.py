"""Predefined queries over a folder of input tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write
data accept an ``output_dir`` for their warehouse, which defaults to a new folder under
``spark.checkpoint.dir``.
"""
