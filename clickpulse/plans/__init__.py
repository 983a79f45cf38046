"""Named jobs. Each takes ``(spark, data_dir)``: ``data_dir`` holds the tables as
``<name>.parquet``; jobs that write tables put them in a fresh folder under the session's
``spark.checkpoint.dir``."""
