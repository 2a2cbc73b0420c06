"""Batch jobs that read a folder of tables and write their results to a store.

Each job has an entry point that takes ``(spark, folder, output=None)``. If ``output`` is omitted,
results are written to temporary files that last until the application exits.
"""
