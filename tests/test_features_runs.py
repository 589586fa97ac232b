"""Features at signing and test runs, against plain lookups and scans."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lastro import jobs
from lastro.plans import features
from lastro.plans.telemetry import decode_telemetry
from tests.conftest import assert_same_rows, duck, rows_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_features_at_signing(spark, folder):
    _, expected = duck(folder, features.CONTRACT_FEATURES_AT_SIGNING_SQL)
    assert_same_rows(rows_of(jobs.contract_features_at_signing(spark, folder)), expected)


LOADS = "numero_contrato long, carga_em string, cnpj_empresa string, data_contratacao string, valor_operacao decimal(18,2), inadimplente_12m byte"


def test_only_the_past_counts(spark):
    rows = [
        (1, "2020-03-01 10:00:00", "1", "2020-02-29", 10, 1),  # known from 2 March 2020, its default from 1 March 2021
        (1, "2021-03-02 00:00:00", "2", "2020-02-29", 99, 1),  # moves to another company a day later
        (2, "2021-02-28 09:00:00", "1", "2021-02-28", 20, 0),
        (3, "2021-03-05 09:00:00", "1.", "2021-03-01", 30, 0),
        (4, "2021-03-01 09:00:00", "1", "2021-03-02", 40, 0),  # loaded before it was signed: not known to itself
        (5, "2022-01-01 09:00:00", "1", "2021-03-03", 50, 0),
        (6, "2022-01-01 09:00:00", "1", "2021-02-30", 50, 0),  # no such day
    ]
    loans = spark.createDataFrame([(a, b, c, d, v * 1, e) for a, b, c, d, v, e in rows], LOADS.replace("decimal(18,2)", "long"))
    loans = loans.withColumns(
        {"carga_em": F.col("carga_em").cast("timestamp_ntz"), "valor_operacao": F.col("valor_operacao").cast("decimal(18,2)"), "agencia_cliente": F.lit("01"), "conta_cliente": F.lit("7")}
    )
    slips = spark.createDataFrame(
        [(1, "1", "7", "5", "2020-11-30 00:00:00"), (2, "001", "7", "x", "2021-02-27 23:59:59"), (2, "001", "7", "x", "2021-02-27 23:59:59"), (3, "1", "7", "7", "2021-02-28 00:00:00")],
        "id_boleto long, agencia string, conta string, valor string, registrado_em string",
    ).withColumn("registrado_em", F.col("registrado_em").cast("timestamp_ntz"))
    found = {r.numero_contrato: tuple(map(int, r[2:7])) for r in features.contract_features_at_signing(loans, slips).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0),
        2: (1, 10, 0, 2, 5),
        3: (2, 30, 1, 2, 7),
        4: (2, 30, 1, 2, 7),
        5: (2, 60, 0, 2, 7),
    }


def brute_force_runs(messages):
    by_serial = defaultdict(list)
    for r in decode_telemetry(messages).collect():
        if r.SNR is not None and r.Timestamp is not None and r.Timestamp["$date"] is not None:
            by_serial[r.SNR].append((r.Timestamp["$date"], r.State, r.T3))
    for serial, rows in by_serial.items():
        rows.sort(key=lambda r: r[0])
        runs = [[rows[0]]]
        for row in rows[1:]:
            if row[0] - runs[-1][-1][0] > 900_000:
                runs.append([])
            runs[-1].append(row)
        for run in runs:
            start, end = (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=run[i][0]) for i in (0, -1))
            t3 = [t for _, _, t in run if t is not None and not math.isnan(t)]
            yield serial, start, end, len(run), len({s for _, s, _ in run} - {None}), sum(t3) / len(t3) if t3 else None, max(t3, default=None)
