"""Predefined jobs over the input tables in ``docketry.schemas``.

Each job takes a SparkSession and the data directory and returns a flat DataFrame. Jobs that write output use a new
folder under ``spark.checkpoint.dir``. To persist results under a custom name, use ``docketry.plans``.
"""
