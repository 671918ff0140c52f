"""Batch jobs and views that apply the operators to tables.

Jobs take a `Warehouse` and write to it. The accompanying `(spark, data_dir)` functions run the
same jobs in a scratch warehouse on top of a data directory and return the stored results.
"""
