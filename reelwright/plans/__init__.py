"""Named queries.

Each query takes a SparkSession and the input table directory, and returns a DataFrame. Most also accept
``warehouse_dir``, where they read the output of earlier jobs and persist their own. Without it, they read
the input tables as is and write to a temporary directory under ``spark.checkpoint.dir``.
"""
