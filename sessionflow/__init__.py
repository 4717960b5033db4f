"""sessionflow: clickstream ingest, sessionization and reporting on Apache Spark.

The package is a set of ``DataFrame -> DataFrame`` operators (``operators``),
column helpers (``functions``), readers and writers (``sources``),
Structured Streaming jobs (``streaming``) and composite batch jobs and
folder-level entry points (``plans``).
"""

__version__ = "0.1.0"
