"""Telemetry jobs against a plain-Python statement of the payload rules."""

from __future__ import annotations

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from lastro.functions import telemetry as TM
from lastro.plans import telemetry as P
from tests.conftest import assert_same_rows, rows_of


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63


def _is_num(v):
    return (isinstance(v, (int, float)) and not isinstance(v, bool))


def brute_decode(value):
    try:
        obj = json.loads(value) if value is not None else None
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return tuple([None] * len(TM.PAYLOAD_FIELDS))
    out = []
    for name, kind in TM.PAYLOAD_FIELDS:
        v = obj.get(name)
        if kind == "string":
            out.append(v if isinstance(v, str) else None)
        elif kind == "long":
            out.append(v if _is_int(v) else None)
        elif kind == "double":
            out.append(float(v) if _is_num(v) else None)
        elif kind == "timestamp_object":
            out.append((v.get("$date") if _is_int(v.get("$date")) else None,) if isinstance(v, dict) else None)
        else:
            out.append(tuple(float(x) if _is_num(x) else None for x in v) if isinstance(v, list) else None)
    return tuple(out)


def brute_reason(value):
    if value is None:
        return "null_value"
    try:
        obj = json.loads(value)
    except ValueError:
        return "malformed"
    if not isinstance(obj, dict):
        return "malformed"
    if any(n not in obj for n in TM.PAYLOAD_NAMES):
        return "missing_field"
    for name, kind in TM.PAYLOAD_FIELDS:
        v = obj[name]
        if v is None:
            continue
        ok = {
            "string": isinstance(v, str),
            "long": _is_int(v),
            "double": _is_num(v),
            "timestamp_object": isinstance(v, dict) and _is_int(v.get("$date")),
            "double_array": isinstance(v, list) and all(x is None or _is_num(x) for x in v),
        }[kind]
        if not ok:
            return "wrong_type"
    return None


def _messages(spark, data_root, which):
    return spark.read.parquet(os.path.join(data_root, which, "telemetry_messages.parquet"))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_decode_matches_brute_force(spark, data_root, which):
    msgs = _messages(spark, data_root, which)
    values = [r.value for r in msgs.select("value").collect()]
    assert_same_rows(rows_of(P.decode_telemetry(msgs)), [brute_decode(v) for v in values])


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_quarantine_matches_brute_force(spark, data_root, which):
    msgs = _messages(spark, data_root, which)
    expected = [
        (r.msg_partition, r.msg_offset, brute_reason(r.value), r.value)
        for r in msgs.collect()
        if brute_reason(r.value) is not None
    ]
    assert_same_rows(rows_of(P.quarantine_telemetry(msgs)), expected)


def test_encode_round_trip_law(spark, data_root):
    """Decoding the re-encoded payload gives the decoded source row."""
    msgs = _messages(spark, data_root, "odd")
    enc = P.encode_telemetry(msgs)
    again = P.decode_telemetry(enc.select(F.col("payload_json").alias("value"), *P.POSITION))
    valid, _ = P.split_valid(msgs)
    assert_same_rows(rows_of(again), rows_of(valid.select(*TM.PAYLOAD_NAMES)))
    text = enc.where(F.col("payload_json").contains("NaN")).limit(1).collect()
    for r in text:
        assert '"NaN"' not in r.payload_json


def test_dedupe_keeps_first_delivery(spark, data_root):
    msgs = _messages(spark, data_root, "odd")
    rows = msgs.collect()
    best = {}
    for r in rows:
        d = brute_decode(r.value)
        if brute_reason(r.value) in ("null_value", "malformed") or d[0] is None:
            continue
        k = (r.received_at, r.msg_partition, r.msg_offset)
        if d[0] not in best or k < best[d[0]][0]:
            best[d[0]] = (k, r)
    expected = [(i, r.msg_partition, r.msg_offset, r.received_at, r.value) for i, (_, r) in best.items()]
    assert_same_rows(rows_of(P.dedupe_telemetry(msgs)), expected)


def test_state_changes_match_sequential_count(spark, data_root):
    msgs = _messages(spark, data_root, "sf0.01")
    first = {r._id: r for r in P.dedupe_telemetry(msgs).collect()}
    seqs = {}
    for i, r in first.items():
        d = dict(zip(TM.PAYLOAD_NAMES, brute_decode(r.value)))
        if d["SNR"] is None or d["Timestamp"] is None or d["Timestamp"][0] is None or d["State"] is None:
            continue
        seqs.setdefault(d["SNR"], []).append((d["Timestamp"][0], i, d["State"]))
    got = {r.SNR: (r.n_messages, r.n_changes) for r in P.telemetry_state_changes(msgs).collect()}
    expected = {}
    for snr, seq in seqs.items():
        seq.sort()
        changes = sum(1 for a, b in zip(seq, seq[1:]) if a[2] != b[2])
        expected[snr] = (len(seq), changes)
    assert got == expected


def test_waveform_stats(spark):
    # made-up waveform messages
    vals = [
        json.dumps({"a_01X": [1.0, 2.0, 3.0, None]}),
        '{"a_01X": [NaN, 4, "x"]}',
        json.dumps({"a_01X": []}),
        json.dumps({"a_01X": [None]}),
    ]
    msgs = spark.createDataFrame([(i, i, v, None) for i, v in enumerate(vals)], "msg_partition int, msg_offset bigint, value string, received_at timestamp_ntz")
    got = {r.msg_offset: r for r in P.telemetry_waveform_stats(msgs).collect()}
    assert set(got) == {0, 1, 3}
    assert got[0].n_samples == 3 and got[0].wave_mean == 2.0 and math.isclose(got[0].wave_std, math.sqrt(2 / 3))
    assert got[1].n_samples == 1 and got[1].wave_max == 4.0 and got[1].wave_std == 0.0
    assert got[3].n_samples == 0 and got[3].wave_mean is None
