"""Spark jobs. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Jobs that write output also take an `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
Where a result can be expressed in SQL, `sql/` contains a reference query that the tests compare it against.
"""
