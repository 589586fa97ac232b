"""Incremental exports that survive restarts and failures.

Two kinds of progress are supported:

* **By file** (:func:`export_new_files`): a Structured Streaming file source
  remembers which files it has read in its checkpoint, and the Parquet file
  sink commits each batch through its own log.  Every source file is
  copied exactly once, whatever stops and restarts happen; a run with no
  new files writes nothing.
* **By key** (:func:`export_by_key`): a high-water mark on one column.  A run
  records its bound before writing, writes into a folder owned by the run
  (overwritten on retry), and commits last; a retried run reuses its
  recorded bound, so a failure between write and commit never duplicates.
  A later row whose key is not above the mark is never exported: use this
  only for keys that grow.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lastro.sinks import fs

RUN = "run="
COMMITTED = "_COMMITTED"
BOUND = "bound.json"


# ------------------------------------------------------------------ by file


def export_new_files(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    target: str,
    checkpoint: str,
    source_format: str = "parquet",
    max_files: int | None = None,
) -> int:
    """Copy the rows of every not-yet-seen file under ``source`` to the
    Parquet folder ``target``.  Returns the number of batches run."""
    reader = spark.readStream.schema(schema).format(source_format)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    q = (
        reader.load(source)
        .writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return len(q.recentProgress)


def read_export(spark: SparkSession, target: str) -> DataFrame:
    """The rows a file-sink export has committed (its log decides)."""
    return spark.read.parquet(target)


# ------------------------------------------------------------------- by key


def _runs(spark: SparkSession, state: str) -> list[int]:
    return sorted(int(n[len(RUN):]) for n in fs.list_children(spark, state) if n.startswith(RUN))


def _committed(spark: SparkSession, state: str, run: int) -> bool:
    return fs.exists(spark, f"{state}/{RUN}{run:08d}/{COMMITTED}")


def _bound(spark: SparkSession, state: str, run: int):
    text = fs.read_text(spark, f"{state}/{RUN}{run:08d}/{BOUND}")
    return None if text is None else json.loads(text)


def bookmark(spark: SparkSession, state: str):
    """The committed high-water mark (``{"mark": value}``), or None."""
    done = [r for r in _runs(spark, state) if _committed(spark, state, r)]
    return _bound(spark, state, done[-1]) if done else None


def export_by_key(spark: SparkSession, rows: DataFrame, key: str, target: str, state: str) -> int:
    """Export the rows whose ``key`` exceeds the committed mark, then move
    the mark to the greatest key seen so far.  Returns the run number."""
    runs = _runs(spark, state)
    done = [r for r in runs if _committed(spark, state, r)]
    last = done[-1] if done else 0
    run = last + 1
    mark = (_bound(spark, state, last) or {}).get("mark") if last else None
    recorded = _bound(spark, state, run)
    if recorded is None:
        seen = rows.agg(F.max(key)).first()[0]
        upper = seen if mark is None or (seen is not None and seen > mark) else mark
        recorded = {"mark": upper, "previous": mark}
        fs.write_text(spark, f"{state}/{RUN}{run:08d}/{BOUND}", json.dumps(recorded))
    lower, upper = recorded.get("previous"), recorded.get("mark")
    cond = F.col(key).isNotNull()
    if lower is not None:
        cond = cond & (F.col(key) > F.lit(lower))
    if upper is not None:
        cond = cond & (F.col(key) <= F.lit(upper))
    rows.where(cond).write.mode("overwrite").parquet(f"{target}/{RUN}{run:08d}")
    fs.write_text(spark, f"{state}/{RUN}{run:08d}/{COMMITTED}", "")
    return run


def read_key_export(spark: SparkSession, target: str, state: str, schema: T.StructType | None = None) -> DataFrame:
    """Rows of the committed runs of a key export."""
    runs = [r for r in _runs(spark, state) if _committed(spark, state, r)]
    paths = [f"{target}/{RUN}{r:08d}" for r in runs if fs.exists(spark, f"{target}/{RUN}{r:08d}")]
    if not paths:
        if schema is None:
            raise ValueError("nothing exported yet and no schema given")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(*paths)
