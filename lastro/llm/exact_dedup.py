"""Exact deduplication by most-significant-byte-first radix partitioning.

All texts start in one group per length.  Each round splits every group by the
next bytes of its texts.  A text that is alone in its group is unique and
leaves; a group whose texts have ended holds equal texts and leaves too.
Groups are told apart by the bytes themselves, so no digest decides equality.

Reading one byte a round would need as many rounds as the longest text has
bytes.  A round therefore takes a span of bytes, each span wider than the last:
most texts part within the first one, and the number of rounds grows with the
logarithm of the longest text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.operators.stored import free_prefix, stored

FIRST_SPAN, GROWTH = 64, 32
RESULTS = ("keep_id", "group_size", "kept")


def equal_text_groups(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """Find documents with equal texts and which of each group stays.

    ``docs`` needs ``doc_id`` and ``text``; its other columns are kept, and
    ``text`` unless ``keep_text`` is false.  Adds ``keep_id`` (the largest
    ``doc_id`` of the equal texts), ``group_size`` and ``kept``, in place of
    columns of these names.  A null text equals an empty one.  A null
    ``doc_id`` stays only if all rows with its text have none.  Rows that
    repeat a ``doc_id`` are one document: all of them are kept or none.  An
    empty table gives an empty result.

    A group of copies may hold a large share of all rows.  Each task counts its
    own copies before the shuffle, and adaptive execution can split the join
    that brings the counts back, because the counts are stored before it.
    """
    p = free_prefix(docs)
    group, span, size, keep, following = (p + x for x in ("group", "span", "size", "keep", "next"))
    columns = [c for c in docs.columns if c.lower() not in RESULTS]
    length = F.coalesce(F.octet_length("text"), F.lit(0))
    active = docs.select(*(F.col(f"`{c}`") for c in columns), length.cast("long").alias(group))
    begin, width, out = 0, FIRST_SPAN, None
    while True:
        active = active.withColumn(span, F.substring(F.coalesce(F.encode("text", "UTF-8"), F.lit(b"")), begin + 1, width))
        shared = stored(
            active.groupBy(group, span)
            .agg(F.count(F.lit(1)).alias(size), F.max("doc_id").alias(keep))
            .where(F.col(size) > 1)
            .withColumn(following, F.monotonically_increasing_id()),
            "radix-groups",
        )
        # texts of one group have one length, so they end together
        ended = F.col(size).isNull() | (length <= begin + width)
        text = F.col("text") if keep_text else F.when(~ended, F.col("text"))
        # a merge join at every size: the shared beginnings grow with the corpus
        split = active.join(shared.hint("merge"), [group, span], "left").withColumns({p + "ended": ended, "text": text}).drop(group, span)
        split = stored(split, "radix-texts")
        keep_id = F.when(F.col(size).isNull(), F.col("doc_id")).otherwise(F.col(keep))
        done = split.where(p + "ended").select(
            *(F.col(f"`{c}`") for c in columns if keep_text or c.lower() != "text"),
            keep_id.alias("keep_id"),
            F.coalesce(size, F.lit(1)).cast("long").alias("group_size"),
            keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        )
        out = done if out is None else out.unionByName(done)
        active = split.where(f"NOT {p}ended")
        if active.isEmpty():
            return out
        active = active.withColumnRenamed(following, group).drop(size, keep, p + "ended")
        begin, width = begin + width, width * GROWTH
