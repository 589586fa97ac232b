"""Contract files as a stream: scoring and paced publishing.

The source is either a landing folder of contract files (read with the
``binaryFile`` source) or a folder of landing-listing deliveries (Parquet
rows of ``doc_path``, ``modified_at``, ``size_bytes``, ``body``); new files
are picked up oldest first.  Progress lives in the checkpoint, so a
restarted query resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState

from lastro.plans import contracts as C
from lastro.sinks import fs
from lastro.sources.landing import landing_stream

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("doc_path", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("body", T.StringType()),
    ]
)

BATCH = "batch="
DRAINED = ".drained"


def listing_stream(spark: SparkSession, source: str, max_files: int | None = None, source_kind: str = "listing") -> DataFrame:
    """New landed files as a stream of listing rows.

    ``source_kind="listing"`` reads Parquet files of listing rows (one
    delivery per file); ``source_kind="files"`` reads a landing folder of
    the contract files themselves.
    """
    if source_kind == "files":
        return landing_stream(spark, source, max_files)
    reader = spark.readStream.schema(LISTING_SCHEMA).format("parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(source)


@contextmanager
def _run_date(spark: SparkSession, checkpoint: str, as_of) -> Iterator[str]:
    """The date that every batch of a run uses.

    Unless the caller fixes it, it is the day on which the run began, noted
    in ``<checkpoint>-runs``.  A run that was stopped before its source was
    drained goes on with its date, even if it is resumed on another day.
    """
    if as_of is not None:
        yield str(as_of)
        return
    folder = f"{checkpoint}-runs"
    names = fs.list_children(spark, folder)
    runs = [n for n in names if not n.endswith(DRAINED)]
    if runs and runs[-1] + DRAINED not in names:
        run = f"{folder}/{runs[-1]}"
    else:
        run = f"{folder}/{len(runs) + 1:08d}"
        fs.write_text(spark, run, str(spark.sql("SELECT current_date()").first()[0]))
    yield fs.read_text(spark, run)
    fs.write_text(spark, run + DRAINED, "")


# How Spark writes the log files of a stream.
LOG_WRITER_KEY = "spark.sql.streaming.checkpointFileManagerClass"
PLAIN_RENAMES = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@contextmanager
def _quick_logs(spark: SparkSession, checkpoint: str) -> Iterator[None]:
    """Write the log files of short batches quickly on a local disk.

    Spark's default writer looks for links before each rename, and Hadoop
    starts a process for every look: about 30 in a batch.  Plain renames are
    as safe on such a disk.  Other stores and a writer that the session
    already names are left alone.
    """
    if spark.conf.get(LOG_WRITER_KEY, None) or not fs.is_local(spark, checkpoint):
        yield
        return
    spark.conf.set(LOG_WRITER_KEY, PLAIN_RENAMES)
    try:
        yield
    finally:
        spark.conf.unset(LOG_WRITER_KEY)


def score_contracts_stream(
    spark: SparkSession,
    source: str,
    sink: str,
    quarantine: str,
    checkpoint: str,
    as_of=None,
    max_files: int | None = None,
    source_kind: str = "listing",
) -> None:
    """Score newly landed files until the source is drained.

    Each micro-batch labels its files once, appends scored rows under
    ``sink`` and the other files with their outcome under ``quarantine``.
    Both go to a folder named after the batch id and written in overwrite
    mode, so a batch replayed after a failure replaces its own output
    instead of adding to it: every file lands exactly once.
    """

    def handle(batch: DataFrame, run_date: str, batch_id: int) -> None:
        labels = C.labelled(batch, run_date).persist()
        try:
            scored = C.score_records(labels.where(F.col("outcome") == "scored"))
            scored.write.mode("overwrite").parquet(f"{sink}/{BATCH}{batch_id:010d}")
            rest = labels.where(F.col("outcome") != "scored").select("doc_path", "numero_contrato", "outcome")
            rest.write.mode("overwrite").parquet(f"{quarantine}/{BATCH}{batch_id:010d}")
        finally:
            labels.unpersist()

    with _run_date(spark, checkpoint, as_of) as run_date:
        q = (
            listing_stream(spark, source, max_files, source_kind)
            .writeStream.foreachBatch(lambda batch, batch_id: handle(batch, run_date, batch_id))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()


def read_batches(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """All batch folders written under ``root``, without the batch column."""
    return spark.read.parquet(root).select(*columns)


def paced_publish_scores(
    spark: SparkSession,
    source: str,
    topic: str,
    checkpoint: str,
    as_of=None,
    max_files: int = 1,
    interval: str = "1 second",
    sink_format: str = "kafka",
    sink_options: dict | None = None,
    source_kind: str = "listing",
) -> None:
    """Publish score messages as a paced stream and stop once drained.

    At most ``max_files`` source files enter each micro-batch (contract
    files, or deliveries of listing rows, whose size then sets the pace) and
    one batch starts per ``interval``; the checkpoint makes restarts resume without
    losing or repeating files.  With ``sink_format="kafka"`` the options
    name the brokers; any sink that accepts ``topic`` and ``value`` columns
    (a file format, for instance) can stand in.
    """
    with _run_date(spark, checkpoint, as_of) as run_date, _quick_logs(spark, checkpoint):
        scores = C.score_contracts(listing_stream(spark, source, max_files, source_kind), run_date)
        messages = C.score_messages(scores, topic, "dict")
        w = messages.writeStream.format(sink_format).option("checkpointLocation", checkpoint)
        for k, v in (sink_options or {}).items():
            w = w.option(k, v)
        q = w.trigger(processingTime=interval).start()
        try:
            q.processAllAvailable()
        finally:
            q.stop()


# What is kept for each contract between batches: its newest file and that file's message.
FEED_STATE = "modified_at timestamp_ntz, doc_path string, value string"
FEED_COLUMNS = "numero_contrato long, doc_path string, modified_at timestamp_ntz, event string, value string"


def _feed_events(key: tuple, files: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Events of one contract's new files, in the order in which they landed."""
    newest, last = (state.get[:2], state.get[2]) if state.exists else (None, None)
    events = []
    # Most contracts have one or two new files, for which sorting and joining frames would take most of the time.
    rows = [row for part in files for row in zip(part["modified_at"], part["doc_path"], part["value"])]
    for landed, path, value in sorted(rows, key=lambda row: row[:2]):
        if newest is not None and (landed, path) <= tuple(newest):
            continue
        if value != last:
            event = "new" if last is None else "withdrawn" if value is None else "changed"
            events.append((key[0], path, landed, event, value))
        newest, last = (landed, path), value
    state.update((newest[0], newest[1], last))
    if events:
        yield pd.DataFrame(events, columns=["numero_contrato", "doc_path", "modified_at", "event", "value"])


def score_change_feed(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    as_of=None,
    max_files: int | None = None,
    sink_format: str = "kafka",
    sink_options: dict | None = None,
    source_kind: str = "listing",
) -> None:
    """Tell consumers when a contract's score appears, changes or is withdrawn.

    Files must arrive in the order in which they were modified.  Each readable
    file replaces the contract's earlier ones; an event is sent only if its
    message differs from the one before, so copies and redeliveries are silent.
    The last message of every contract is kept in Spark's state store, below
    ``checkpoint``, so that runs go on where the last one stopped.  A file older
    than the contract's newest one is passed over.

    A file format as sink gets every event once, with its columns; a Kafka topic
    (named in the options) gets it as a JSON value with the contract number as
    key, and after a failure may get it again.  Runs until the source is drained.
    """
    with _run_date(spark, checkpoint, as_of) as run_date:
        files = C.labelled(listing_stream(spark, source, max_files, source_kind), run_date)
        messages = C.file_messages(files.where(~F.col("malformed") & F.col("numero_contrato").isNotNull()))
        events = messages.groupBy("numero_contrato").applyInPandasWithState(_feed_events, FEED_COLUMNS, FEED_STATE, "append", "NoTimeout")
        if sink_format == "kafka":
            events = events.select(F.col("numero_contrato").cast("string").alias("key"), F.to_json(F.struct("*")).alias("value"))
        w = events.writeStream.format(sink_format).outputMode("append").option("checkpointLocation", checkpoint)
        q = w.options(**(sink_options or {})).trigger(availableNow=True).start()
        q.awaitTermination()
