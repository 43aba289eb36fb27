"""Warehouse jobs and reports.

Each module holds DataFrame-level functions (tables in, table out) and
``*_job(spark, source_dir)`` functions that read a source folder, run the
job end to end and return its result.
"""
