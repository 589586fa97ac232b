"""Intermediate results on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lastro.session import scratch_path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet below the session's checkpoint folder and read it back.

    Cuts the lineage like ``checkpoint()``, in compressed columns: later steps
    read only what they need, and no executor holds the only copy.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_prefix(df: DataFrame) -> str:
    """A prefix that no column name of ``df`` starts with."""
    prefix = "_"
    while any(c.startswith(prefix) for c in df.columns):
        prefix += "_"
    return prefix
