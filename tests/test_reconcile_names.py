"""Instalments matched to slips, and almost equal names, against brute force."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from lastro import jobs
from lastro.plans import catalog, names, reconcile
from tests.conftest import assert_same_rows, duck, rows_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def best_first(payments, slip_rows):
    """Go through all fits in order: {(contract, position): slip}."""
    by_account = defaultdict(list)
    for branch, account, due, charged, slip in slip_rows:
        by_account[branch, account].append((due, charged, slip))
    fits = [
        (abs((paid_on - due).days), abs(paid - charged), slip, contract, position)
        for branch, account, paid_on, paid, contract, position in payments
        for due, charged, slip in by_account[branch, account]
        if abs((paid_on - due).days) <= 5 and abs(paid - charged) < 1
    ]
    kept, used = {}, set()
    for _, _, slip, contract, position in sorted(fits):
        if slip not in used and (contract, position) not in kept:
            used.add(slip)
            kept[contract, position] = slip
    return kept


PAYMENTS = "branch string, account string, paid_on date, paid decimal(18,2), numero_contrato long, position int"
SLIPS = "branch string, account string, due date, charged decimal(18,2), id_boleto long"


@pytest.mark.parametrize("days, cents, n", [(1, 1, 300), (3, 2, 150), (14, 250, 200)])
def test_crowded_accounts(spark, days, cents, n):
    rng = random.Random(days)

    def kind():
        return "#1", rng.choice("ab"), dt.date(1970, 1, 3) + dt.timedelta(rng.randrange(days)), Decimal(rng.randrange(cents)) / 100 - 1

    payments = [(*kind(), rng.randrange(9), i) for i in range(n)]
    slip_rows = [(*kind(), i) for i in rng.sample(range(10 * n), n + 20)]
    found = reconcile.match_payments(spark.createDataFrame(payments, PAYMENTS), spark.createDataFrame(slip_rows, SLIPS))
    rows = found.collect()
    expected = best_first(payments, slip_rows)
    assert len(rows) == len(expected)
    assert {(r.numero_contrato, r.position): r.id_boleto for r in rows} == expected


def test_equal_rows_do_not_become_all_pairs(spark):
    day, amount = dt.date(2024, 1, 1), Decimal("10.00")
    payments = spark.createDataFrame([("#1", "a", day, amount, 1, i) for i in range(400)], PAYMENTS)
    equal = spark.createDataFrame([("#1", "a", day, amount, i) for i in range(500)], SLIPS)
    assert reconcile._fits(payments, equal).count() <= 500


def test_similar_holder_names(spark, folder):
    _, expected = duck(folder, names.SIMILAR_HOLDER_NAMES_SQL)
    assert expected
    assert_same_rows(rows_of(jobs.similar_holder_names(spark, folder)), expected)


def test_similar_short_names(spark):
    rows = [("1", "ab"), ("2", "ba"), ("2.", "AB "), ("3", "a"), ("4", "abcde"), ("4", "abcdef"), ("5", "xyz"), ("", "abc"), (None, "abc"), ("6", " "), ("7", None), ("8", "x\U0001f600z")]
    holders = spark.createDataFrame(rows, "cnpj string, nome string")
    assert {tuple(r) for r in names.similar_holder_names(holders).collect()} == {
        ("ab", "ba", 2, 2), ("a", "ab", 1, 3), ("a", "ba", 1, 2), ("xyz", "x\U0001f600z", 1, 2),
    }
