"""Composite jobs and the folder-level entry points.

Functions named after a report take ``(spark, tables)``, where ``tables`` is a folder holding
``<name>.parquet`` tables, and return the report as a DataFrame. The ``*_SQL`` constants state
the same results in plain SQL over views named after the tables; tests compare both.
"""
