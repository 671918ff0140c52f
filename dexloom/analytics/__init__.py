"""Reports over the stored tables. Each takes `(spark, data_dir)` and returns a DataFrame."""
