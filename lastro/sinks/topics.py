"""Message topics: one keyless UTF-8 message per row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def publish_messages(messages: DataFrame, sink_format: str = "kafka", mode: str = "append", **options) -> None:
    """Write ``topic``/``value`` rows to a message sink.

    With ``sink_format="kafka"`` each row becomes one keyless message whose
    value is the UTF-8 bytes of ``value`` (options name the brokers, e.g.
    ``**{"kafka.bootstrap.servers": "host:9092"}``).  Executors write in
    parallel; delivery is at least once and ordered only within a
    partition.  Any other format (``json``, ``parquet``) writes the same two
    columns to ``options["path"]``, which serves as a stand-in topic.
    """
    if sink_format == "kafka":
        out = messages.select("topic", F.encode(F.col("value"), "UTF-8").alias("value"))
        out.write.format("kafka").options(**options).save()
        return
    path = options.pop("path")
    messages.select("topic", "value").write.mode(mode).format(sink_format).options(**options).save(path)
