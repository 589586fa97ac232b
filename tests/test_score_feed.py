"""The score change feed: batches, restarts and redeliveries."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lastro import jobs
from lastro.plans import contracts as C
from lastro.streaming.contracts import score_change_feed
from tests.conftest import assert_same_rows, rows_of

AS_OF = "2024-02-01"


def expected_events(spark, folder):
    """Every file after the other, in plain Python."""
    labels = C.labelled(spark.read.parquet(f"{folder}/contract_documents.parquet"), AS_OF)
    malformed = {r.doc_path for r in jobs.read_contract_documents(spark, folder).where("malformed").collect()}
    last, out = {}, []
    for r in sorted(C.file_messages(labels).collect(), key=lambda r: (r.modified_at, r.doc_path)):
        if r.doc_path not in malformed and r.numero_contrato is not None:
            before = last.get(r.numero_contrato)
            if r.value != before:
                event = "new" if before is None else "withdrawn" if r.value is None else "changed"
                out.append((r.numero_contrato, r.doc_path, r.modified_at, event, r.value))
            last[r.numero_contrato] = r.value
    return out


@pytest.mark.parametrize("name, waves", [("sf0.01", 3), ("odd", 1)])
def test_batches_and_restarts_change_nothing(spark, data_root, scratch, name, waves):
    folder = os.path.join(data_root, name)
    listing = spark.read.parquet(f"{folder}/contract_documents.parquet")
    days = sorted(r[0] for r in listing.select("modified_at").collect())
    cuts = [days[0], *(days[len(days) * i // waves] for i in range(1, waves)), None]
    for start, end in zip(cuts, cuts[1:]):
        wave = listing.where((F.col("modified_at") >= start) & (F.lit(True) if end is None else F.col("modified_at") < end))
        wave.write.mode("append").parquet(f"{scratch}/in")
        for _ in range(2):  # the second run finds nothing new
            score_change_feed(spark, f"{scratch}/in", f"{scratch}/ckpt", AS_OF, sink_format="parquet", sink_options={"path": f"{scratch}/feed"})
    expected = expected_events(spark, folder)
    assert {e[3] for e in expected} >= {"new", "changed"}
    assert_same_rows(rows_of(spark.read.parquet(f"{scratch}/feed")), expected)


def test_silent_contracts_build_no_frame():
    import pandas as pd

    from lastro.streaming.contracts import _feed_events

    class Kept:  # a made-up state: the contract's last file and message
        exists, get = True, (pd.Timestamp("2024-01-01"), "a", "same")

        def update(self, new):
            self.get = new

    kept = Kept()
    again = pd.DataFrame({"modified_at": [pd.Timestamp("2024-01-02")], "doc_path": ["b"], "value": ["same"]})
    assert list(_feed_events((1,), iter([again]), kept)) == []
    assert kept.get == (pd.Timestamp("2024-01-02"), "b", "same")
