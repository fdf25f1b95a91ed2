"""Predefined queries. Each takes a SparkSession and an archive path, and returns a DataFrame.

Queries that write output use a new folder under ``spark.checkpoint.dir`` and return the data read
back from it. To keep the output, call the underlying job with your own store, or use the CLI.
Queries that can be expressed in SQL have a ``.sql`` file of the same name in their package.
"""
