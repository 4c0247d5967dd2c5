"""Jobs: read a data folder, compose operators, return a DataFrame.

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds the tables as
``<name>.parquet``.  Jobs that persist results (models, exports, typed
tables) write under the shared folder named by ``spark.checkpoint.dir``.
"""
