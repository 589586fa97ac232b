"""Keyed "newest wins" tables kept as versioned Parquet folders.

Without a transactional table format, a merge is written copy-on-write: the
stored version and the incoming rows are reduced to the newest row per key
and written as the next version folder; readers take the highest version
that finished (it holds ``_SUCCESS``).  A crash mid-write leaves an
unfinished folder that is ignored and overwritten by the retry, so a merge
is all-or-nothing.  A late row older than the stored one never wins, so
applying loads in any grouping gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.sinks import fs

PREFIX = "v="


def _versions(spark: SparkSession, root: str) -> list[int]:
    out = []
    for name in fs.list_children(spark, root):
        if name.startswith(PREFIX) and fs.exists(spark, f"{root}/{name}/_SUCCESS"):
            out.append(int(name[len(PREFIX):]))
    return sorted(out)


def current_version(spark: SparkSession, root: str) -> int | None:
    v = _versions(spark, root)
    return v[-1] if v else None


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    v = current_version(spark, root)
    return None if v is None else spark.read.parquet(f"{root}/{PREFIX}{v:08d}")


def newest_rows(rows: DataFrame, key: str, order: str) -> DataFrame:
    """One row per ``key``, the one with the greatest ``order`` (partial
    aggregation before the shuffle)."""
    cols = rows.columns
    best = rows.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_r"))
    return best.select("_r.*")


def merge_newest(spark: SparkSession, incoming: DataFrame, root: str, key: str, order: str) -> DataFrame:
    """Merge ``incoming`` into the table at ``root``: per key, a row
    replaces the stored one only when its ``order`` value is newer."""
    stored = read_current(spark, root)
    rows = incoming if stored is None else stored.unionByName(incoming.select(*stored.columns))
    v = (current_version(spark, root) or 0) + 1
    path = f"{root}/{PREFIX}{v:08d}"
    newest_rows(rows, key, order).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
