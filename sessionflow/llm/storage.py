"""Intermediate tables of the corpus jobs, kept in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sessionflow.sources.workspace import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once and returns the written table.

    Later steps then read a finished result instead of repeating the work, lineage ends at
    the table, and a lost executor costs no more than the step that was running.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
