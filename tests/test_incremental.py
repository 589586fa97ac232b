"""Restarts, reruns and failures of the incremental and streaming jobs."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lastro.plans import contracts as C
from lastro.streaming import contracts as SC
from lastro.streaming import incremental as INC
from lastro.streaming.merge import merge_newest, read_current

KEY_SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.IntegerType())])


def _rows(spark, keys):
    # made-up rows keyed by the given texts
    return spark.createDataFrame([(k, i) for i, k in enumerate(keys)], KEY_SCHEMA)


def test_bookmark_sequence(spark, scratch):
    target, state = f"{scratch}/out", f"{scratch}/state"
    INC.export_by_key(spark, _rows(spark, ["1", "2", "3"]), "k", target, state)
    assert INC.read_key_export(spark, target, state).count() == 3
    INC.export_by_key(spark, _rows(spark, []), "k", target, state)
    assert INC.read_key_export(spark, target, state).count() == 3
    INC.export_by_key(spark, _rows(spark, ["4", "5"]), "k", target, state)
    assert INC.read_key_export(spark, target, state).count() == 5
    INC.export_by_key(spark, _rows(spark, ["0"]), "k", target, state)
    assert sorted(r.k for r in INC.read_key_export(spark, target, state).collect()) == ["1", "2", "3", "4", "5"]
    assert INC.bookmark(spark, state)["mark"] == "5"


def test_file_export_exactly_once_across_waves(spark, scratch):
    src, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    _rows(spark, ["a", "b", "b"]).write.mode("append").parquet(src)
    INC.export_new_files(spark, src, KEY_SCHEMA, out, ckpt)
    _rows(spark, ["0", "c"]).write.mode("append").parquet(src)
    INC.export_new_files(spark, src, KEY_SCHEMA, out, ckpt, max_files=1)
    before = INC.read_export(spark, out).count()
    INC.export_new_files(spark, src, KEY_SCHEMA, out, ckpt)
    rows = sorted(r.k for r in INC.read_export(spark, out).collect())
    assert rows == ["0", "a", "b", "b", "c"] and before == 5


def test_merge_newest_is_order_independent(spark, scratch):
    t = dt.datetime
    loads = [("1", t(2020, 1, 1), "old"), ("1", t(2021, 1, 1), "new"), ("2", t(2020, 5, 1), "only")]
    schema = "k string, at timestamp_ntz, v string"
    one = merge_newest(spark, spark.createDataFrame(loads, schema), f"{scratch}/a", "k", "at")
    merge_newest(spark, spark.createDataFrame(loads[1:2], schema), f"{scratch}/b", "k", "at")
    merge_newest(spark, spark.createDataFrame([loads[0], loads[2]], schema), f"{scratch}/b", "k", "at")
    two = read_current(spark, f"{scratch}/b")
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, two.collect()))
    assert {r.k: r.v for r in two.collect()} == {"1": "new", "2": "only"}


def test_score_stream_equals_batch(spark, data_root, scratch):
    listing = spark.read.parquet(os.path.join(data_root, "sf0.001", "contract_documents.parquet"))
    src, sink, quar, ckpt = (f"{scratch}/{n}" for n in ("src", "sink", "quar", "ckpt"))
    listing.where(F.col("modified_at") < "2020-01-01").write.parquet(src, mode="append")
    SC.score_contracts_stream(spark, src, sink, quar, ckpt, as_of="2019-12-31")
    listing.where(~(F.col("modified_at") < "2020-01-01")).write.parquet(src, mode="append")
    SC.score_contracts_stream(spark, src, sink, quar, ckpt, as_of="2019-12-31")
    SC.score_contracts_stream(spark, src, sink, quar, ckpt, as_of="2019-12-31")
    got = SC.read_batches(spark, sink, C.SCORE_COLUMNS)
    want = C.score_contracts(listing, "2019-12-31")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    labels = C.label_contract_outcomes(listing, "2019-12-31").where(F.col("outcome") != "scored")
    q = SC.read_batches(spark, quar, ["doc_path", "numero_contrato", "outcome"])
    assert sorted(map(tuple, q.collect())) == sorted(map(tuple, labels.collect()))


def test_quick_logs_only_for_the_run(spark, scratch):
    key = SC.LOG_WRITER_KEY
    with SC._quick_logs(spark, scratch):
        assert spark.conf.get(key) == SC.PLAIN_RENAMES
    assert spark.conf.get(key, None) is None
    spark.conf.set(key, "a.Writer")
    try:
        with SC._quick_logs(spark, scratch):
            assert spark.conf.get(key) == "a.Writer"
        assert spark.conf.get(key) == "a.Writer"
    finally:
        spark.conf.unset(key)


def test_file_export_resumes_after_an_interrupted_run(spark, scratch):
    import time

    src, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    for i in range(4):
        _rows(spark, [f"w{i}a", f"w{i}b"]).coalesce(1).write.mode("append").parquet(src)
    # an earlier run that stopped after its first micro-batch
    q = (
        spark.readStream.schema(KEY_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
        .writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt)
        .trigger(processingTime="1 hour").start()
    )
    deadline = time.time() + 60
    while not q.recentProgress and time.time() < deadline:
        time.sleep(0.2)
    q.stop()
    partial = INC.read_export(spark, out).count()
    assert 0 < partial < 8
    INC.export_new_files(spark, src, KEY_SCHEMA, out, ckpt)
    rows = sorted(r.k for r in INC.read_export(spark, out).collect())
    assert rows == sorted(f"w{i}{s}" for i in range(4) for s in "ab")
