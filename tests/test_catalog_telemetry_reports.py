"""Catalog checks, approximate reports and telemetry summaries."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re
from collections import defaultdict

import pytest

from lastro import jobs
from lastro.functions import telemetry as TM
from lastro.plans import catalog
from tests.conftest import assert_same_rows, duck, rows_of
from tests.test_holders_messages import _cnpj_ok
from tests.test_telemetry import brute_decode, brute_reason



@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf001(request, data_root):
    """Run these checks on the regular and on the odd (dirty) tables."""
    return os.path.join(data_root, request.param)


def _iso(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def test_validate_loan_contracts(spark, sf001):
    loans = spark.read.parquet(os.path.join(sf001, "loan_contracts.parquet")).collect()
    codes = {r.codigo_modalidade for r in spark.read.parquet(os.path.join(sf001, "product_types.parquet")).collect()}
    expected = {}
    for r in loans:
        s, d = _iso(r.data_contratacao), _iso(r.data_vencimento)
        reasons = []
        if not _cnpj_ok(r.cnpj_empresa):
            reasons.append("bad_cnpj")
        if s is None:
            reasons.append("bad_signing_date")
        if d is None or (s is not None and d < s):
            reasons.append("bad_due_date")
        if r.codigo_modalidade is None or r.codigo_modalidade.strip(" ") not in codes:
            reasons.append("unknown_product")
        if r.quantidade_parcelas_pagas is None:
            reasons.append("missing_count")
        if r.valor_operacao is None or r.valor_operacao <= 0:
            reasons.append("bad_amount")
        if reasons:
            expected[(r.numero_contrato, r.carga_em)] = tuple(sorted(reasons))
    got = jobs.validate_loan_contracts(spark, sf001)
    assert_same_rows(rows_of(got), [(k[0], k[1], v) for k, v in expected.items()])


def test_approximate_distinct_counts(spark, sf001):
    _, exact = duck(sf001, "SELECT agencia, count(DISTINCT conta) FROM payment_slips GROUP BY 1")
    got = {r.agencia: r.n_accounts_approx for r in jobs.approx_distinct_accounts_by_branch(spark, sf001).collect()}
    assert set(got) == {a for a, _ in exact}
    for a, n in exact:
        assert abs(got[a] - n) <= max(0.05 * n, 0.5)
    _, exact = duck(sf001, "SELECT trim(codigo_modalidade), count(DISTINCT regexp_replace(cnpj_empresa, '[^0-9]', '', 'g')) FROM loan_contracts GROUP BY 1")
    got = {r.codigo_modalidade: r.n_companies_approx for r in jobs.approx_distinct_companies_by_product(spark, sf001).collect()}
    assert set(got) == {a for a, _ in exact}
    for a, n in exact:
        assert abs(got[a] - n) <= max(0.05 * n, 0.5)


def test_heavy_hitters(spark, sf001):
    _, rows = duck(sf001, "SELECT agencia, conta, count(DISTINCT id_boleto) FROM payment_slips GROUP BY 1, 2")
    total = sum(n for _, _, n in rows)
    got = {(r.agencia, r.conta): r for r in jobs.heavy_hitter_accounts(spark, sf001).collect()}
    for a, c, n in rows:
        if n >= 0.01 * total:
            assert (a, c) in got and abs(got[(a, c)].n_slips_approx - n) <= 0.05 * n
        if n < 0.005 * total:
            assert (a, c) not in got
    for r in got.values():
        assert math.isclose(r.share_approx, r.n_slips_approx / total)


def _exact_quantile_ok(values, q, got, rank_tol=0.01, rel=0.02):
    vals = sorted(values)
    n = len(vals)
    target = q * n
    ranks = [i for i, v in enumerate(vals, start=1) if v == got]
    assert ranks, f"{got} is not an observed value"
    assert min(abs(r - target) for r in ranks) <= max(rank_tol * n, 1) + 1
    exact = vals[max(0, math.ceil(target) - 1)]
    assert math.isclose(got, exact, rel_tol=rel, abs_tol=1e-9) or min(abs(r - target) for r in ranks) <= rank_tol * n + 1


@pytest.fixture(scope="module")
def telemetry_rows(spark, sf001):
    msgs = spark.read.parquet(os.path.join(sf001, "telemetry_messages.parquet")).collect()
    out = []
    for r in msgs:
        if brute_reason(r.value) in ("null_value", "malformed"):
            continue
        out.append((r, dict(zip(TM.PAYLOAD_NAMES, brute_decode(r.value)))))
    return out


def _good(x):
    return x is not None and not math.isnan(x)


def test_signal_quantiles(spark, sf001, telemetry_rows):
    groups = defaultdict(list)
    for _, d in telemetry_rows:
        if d["TTNR"] is not None:
            groups[d["TTNR"]].append(d)
    got = {r.TTNR: r for r in jobs.telemetry_signal_quantiles(spark, sf001).collect()}
    assert set(got) == set(groups)
    for k, ds in groups.items():
        assert got[k].n_messages == len(ds)
        for field, p50, p90 in (("T3", "t3_p50", "t3_p90"), ("pT", "pt_p50", "pt_p90")):
            vals = [d[field] for d in ds if _good(d[field])]
            _exact_quantile_ok(vals, 0.5, getattr(got[k], p50))
            _exact_quantile_ok(vals, 0.9, getattr(got[k], p90))


def test_arrival_lag(spark, sf001, telemetry_rows):
    groups = defaultdict(list)
    for r, d in telemetry_rows:
        if d["SNR"] is not None and d["Timestamp"] is not None and d["Timestamp"][0] is not None:
            delta = r.received_at - dt.datetime(1970, 1, 1)
            recv_us = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
            groups[d["SNR"]].append((recv_us - d["Timestamp"][0] * 1000) / 1e6)
    got = {r.SNR: r for r in jobs.telemetry_arrival_lag(spark, sf001).collect()}
    assert set(got) == set(groups)
    for k, lags in groups.items():
        assert got[k].n_messages == len(lags)
        assert math.isclose(got[k].lag_max_s, max(lags), abs_tol=1e-3)
        _exact_quantile_ok(lags, 0.5, got[k].lag_p50_s, rel=0.05)
        _exact_quantile_ok(lags, 0.9, got[k].lag_p90_s, rel=0.05)


def test_hourly_stats_and_latest(spark, sf001, telemetry_rows):
    first = {}
    for r, d in telemetry_rows:
        if d["_id"] is None:
            continue
        k = (r.received_at, r.msg_partition, r.msg_offset)
        if d["_id"] not in first or k < first[d["_id"]][0]:
            first[d["_id"]] = (k, d)
    hours = defaultdict(list)
    for _, d in first.values():
        if d["SNR"] is not None and d["Timestamp"] is not None and d["Timestamp"][0] is not None:
            ms = d["Timestamp"][0]
            hours[(d["SNR"], dt.datetime.fromtimestamp(ms // 3_600_000 * 3600, dt.timezone.utc).replace(tzinfo=None))].append(d)

    def avg(xs):
        xs = [x for x in xs if _good(x)]
        return sum(xs) / len(xs) if xs else None

    def mn(xs, f):
        xs = [x for x in xs if _good(x)]
        return f(xs) if xs else None

    expected = [
        (s, h, len(ds), avg([d["T3"] for d in ds]), mn([d["T3"] for d in ds], min), mn([d["T3"] for d in ds], max),
         avg([d["pT"] for d in ds]))
        for (s, h), ds in hours.items()
    ]
    assert_same_rows(rows_of(jobs.telemetry_hourly_stats(spark, sf001)), expected)

    best = {}
    for r, d in telemetry_rows:
        if d["SNR"] is None or d["Timestamp"] is None or d["Timestamp"][0] is None:
            continue
        k = (d["Timestamp"][0], r.received_at, r.msg_partition, r.msg_offset)
        if d["SNR"] not in best or k > best[d["SNR"]][0]:
            best[d["SNR"]] = (k, d)
    expected = [
        (s, dt.datetime.fromtimestamp(k[0] / 1000, dt.timezone.utc).replace(tzinfo=None), d["TTNR"], d["State"], d["T3"], d["pT"])
        for s, (k, d) in best.items()
    ]
    from lastro.plans import telemetry as P

    msgs = spark.read.parquet(os.path.join(sf001, "telemetry_messages.parquet"))
    assert_same_rows(rows_of(P.telemetry_latest_by_serial(msgs)), expected)


def test_event_round_trip_law(spark, sf001):
    got = jobs.decode_event_telemetry(spark, sf001)
    _, expected = duck(sf001, "SELECT event_id, CAST(floor(epoch_us(ts) / 1000) AS BIGINT), event_type, user_id, value, value FROM events")
    assert_same_rows(rows_of(got), expected)


def test_export_contracts_by_key_rule(spark, sf001):
    from lastro.session import scratch_path
    from lastro.streaming import incremental as INC

    loans = spark.read.parquet(os.path.join(sf001, "loan_contracts.parquet"))
    rows = loans.collect()
    cuts = sorted({r.carga_em for r in rows})
    bounds = [cuts[len(cuts) // 3], cuts[2 * len(cuts) // 3]]
    target, state = scratch_path(spark, "t-export"), scratch_path(spark, "t-state")
    waves = [
        [r for r in rows if r.carga_em <= bounds[0]],
        [r for r in rows if bounds[0] < r.carga_em <= bounds[1]],
        [r for r in rows if r.carga_em > bounds[1]],
    ]
    from pyspark.sql import functions as F

    for lo, hi in ((None, bounds[0]), (bounds[0], bounds[1]), (bounds[1], None)):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("carga_em") > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("carga_em") <= F.lit(hi))
        INC.export_by_key(spark, loans.where(cond), "cnpj_empresa", target, state)
    expected, seen = [], None
    for wave in waves:
        for r in wave:
            if seen is None or r.cnpj_empresa > seen:
                expected.append(tuple(r))
        top = max((r.cnpj_empresa for r in wave), default=None)
        if top is not None and (seen is None or top > seen):
            seen = top
    got = INC.read_key_export(spark, target, state).select(*loans.columns)
    assert_same_rows(rows_of(got), expected)


def test_current_contracts_table_is_merged(spark, sf001):
    got = jobs.current_contracts(spark, sf001)
    cols, expected = duck(sf001, catalog.CURRENT_CONTRACTS_SQL)
    assert got.columns == cols
    assert_same_rows(rows_of(got), expected)


def test_archive_partitions_by_event_day(spark, sf001):
    got = jobs.archive_telemetry_by_day(spark, sf001)
    msgs = spark.read.parquet(os.path.join(sf001, "telemetry_messages.parquet")).collect()
    expected = []
    for r in msgs:
        d = brute_decode(r.value)
        ms = d[2][0] if d[2] is not None else None
        day = None if ms is None else dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).date()
        expected.append((r.msg_partition, r.msg_offset, *d, day))
    assert_same_rows(rows_of(got), expected)
    assert json.dumps(got.columns[-1]) == '"event_date"'


def test_telemetry_gaps(spark, sf001, telemetry_rows):
    first = {}
    for r, d in telemetry_rows:
        if d["_id"] is None:
            continue
        k = (r.received_at, r.msg_partition, r.msg_offset)
        if d["_id"] not in first or k < first[d["_id"]][0]:
            first[d["_id"]] = (k, d)
    seqs = defaultdict(list)
    for _, d in first.values():
        if d["SNR"] is not None and d["Timestamp"] is not None and d["Timestamp"][0] is not None:
            seqs[d["SNR"]].append(d["Timestamp"][0])
    def to_ts(x):
        return dt.datetime.fromtimestamp(x / 1000, dt.timezone.utc).replace(tzinfo=None)

    expected = []
    for snr, ms in seqs.items():
        ms.sort()
        for a, b in zip(ms, ms[1:]):
            if b - a > 900_000:
                expected.append((snr, to_ts(a), to_ts(b), (b - a) / 1000.0))
    assert_same_rows(rows_of(jobs.telemetry_gaps(spark, sf001)), expected)
