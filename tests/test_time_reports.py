"""Reports over time: versions, vintages, holders at a date, time in a state, and connected exposure."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lastro import jobs
from lastro.plans import catalog, history
from lastro.plans.telemetry import decode_telemetry
from tests.conftest import assert_same_rows, duck, rows_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def current(folder, *columns):
    names, rows = duck(folder, catalog.CURRENT_CONTRACTS_SQL)
    return [tuple(r[names.index(c)] for c in columns) for r in rows]


def test_contract_versions(spark, folder, scratch):
    _, expected = duck(folder, history.CONTRACT_CHANGE_HISTORY_SQL)
    assert_same_rows(rows_of(jobs.contract_change_history(spark, folder)), expected)
    # loads that arrive in another order, some of them twice
    loads = spark.read.parquet(f"{folder}/loan_contracts.parquet").withColumn("wave", F.xxhash64("carga_em", "cnpj_empresa") % 3)
    for wave in (0, -2, 1, 2, -1, 0):
        history.extend_history(spark, loads.where(F.col("wave") == wave).drop("wave"), f"{scratch}/h")
    assert_same_rows(rows_of(history.read_history(spark, f"{scratch}/h")), expected)


def test_a_late_load_splits_a_version(spark, scratch):
    names = ["numero_contrato", "carga_em", *history.VALUES]

    def load(day, amount):
        values = {"numero_contrato": 1, "carga_em": dt.datetime(2024, 1, day), "valor_operacao": amount}
        return spark.createDataFrame([tuple(values.get(n) for n in names)], ", ".join(f"{n} {'timestamp_ntz' if n == 'carga_em' else 'int'}" for n in names))

    history.extend_history(spark, load(1, 5).union(load(9, 5)), scratch)
    assert [r.valid_to for r in history.read_history(spark, scratch).collect()] == [None]
    os.makedirs(f"{scratch}/part=00000002")  # what a merge that failed leaves
    history.extend_history(spark, load(4, 7), scratch)
    rows = history.read_history(spark, scratch).orderBy("version").collect()
    assert [(r.valid_from.day, r.valor_operacao, r.changed) for r in rows] == [(1, 5, []), (4, 7, ["valor_operacao"]), (9, 5, ["valor_operacao"])]


def iso_date(text):
    try:
        return dt.date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d{2}-\d{2}", text or "") else None
    except ValueError:
        return None


def test_repayment_vintages(spark, folder):
    latest = {r.doc_path for r in jobs.latest_contract_documents(spark, folder).collect()}
    contracts = {n: (iso_date(d), v) for n, d, v in current(folder, "numero_contrato", "data_contratacao", "valor_operacao")}
    cohorts, paid = defaultdict(lambda: [0, Decimal(0)]), defaultdict(lambda: defaultdict(Decimal))
    quarter = {n: d and dt.date(d.year, (d.month - 1) // 3 * 3 + 1, 1) for n, (d, _) in contracts.items()}
    for n, (_, v) in contracts.items():
        cohorts[quarter[n]][0] += 1
        cohorts[quarter[n]][1] += v
    for r in jobs.contract_payment_lines(spark, folder).collect():
        if r.doc_path in latest and r.numero_contrato in contracts and r.valor is not None and r.data_pagamento:
            day = contracts[r.numero_contrato][0]
            age = day and (r.data_pagamento.year - day.year) * 12 + r.data_pagamento.month - day.month
            paid[quarter[r.numero_contrato]][max(0, age or 0)] += r.valor
    expected = []
    for cohort, (n, lent) in cohorts.items():
        total = Decimal(0)
        for age in range(max(paid[cohort], default=0) + 1):
            total += paid[cohort][age]
            expected.append((cohort, age, n, lent, paid[cohort][age], total, float(total) / float(lent) if lent else None))
    assert_same_rows(rows_of(jobs.repayment_vintages(spark, folder)), expected)


def test_time_in_each_state(spark, folder):
    messages = spark.createDataFrame(jobs.dedupe_telemetry(spark, folder).collect())
    by_serial, expected = defaultdict(list), defaultdict(int)
    for r in decode_telemetry(messages).collect():
        if None not in (r.SNR, r.State, r.Timestamp) and r.Timestamp["$date"] is not None:
            by_serial[r.SNR].append((r.Timestamp["$date"], r["_id"], r.State))
    day = 86_400_000
    for serial, rows in by_serial.items():
        rows.sort()
        for (start, _, state), (end, _, _) in zip(rows, rows[1:]):
            while start < end:
                stop = min(end, (start // day + 1) * day)
                expected[serial, dt.date(1970, 1, 1) + dt.timedelta(start // day), state] += stop - start
                start = stop
    assert_same_rows(rows_of(jobs.state_time_by_day(spark, folder)), [(*k, v) for k, v in expected.items()])


def test_connected_client_exposure(spark, folder):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    _, holders = duck(folder, "SELECT agencia, conta, cnpj FROM account_holders")
    loans = current(folder, "agencia_cliente", "conta_cliente", "cnpj_empresa", "valor_operacao")
    for branch, account, tax_id, *_ in [*holders, *loans]:
        node, client = (branch.rjust(4, "0"), account), re.sub("[^0-9]", "", tax_id or "")
        find(node)
        if client:
            parent[find(client)] = find(node)
    groups, lent = defaultdict(set), defaultdict(list)
    for node in list(parent):
        groups[find(node)].add(node)
    for branch, account, _, amount in loans:
        lent[find((branch.rjust(4, "0"), account))].append(amount)
    everything = sum(map(sum, lent.values()))
    expected = []
    for root, amounts in lent.items():
        accounts = [n for n in groups[root] if isinstance(n, tuple)]
        expected.append((*min(accounts), len(groups[root]) - len(accounts), len(accounts), len(amounts), sum(amounts), float(sum(amounts)) / float(everything)))
    assert_same_rows(rows_of(jobs.connected_client_exposure(spark, folder)), expected)
