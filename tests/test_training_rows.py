"""Training rows are spread over tasks.  All rows are made up for the test."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from lastro.plans.risk import dealt_evenly


def test_training_rows_are_spread(spark):
    rows = dealt_evenly(spark.range(4000).withColumnRenamed("id", "numero_contrato").coalesce(1), per_task=1000)
    assert rows.count() == 4000
    assert max(Counter(r[0] for r in rows.select(F.spark_partition_id()).collect()).values()) < 2000
