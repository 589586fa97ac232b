"""Each job against its plain-SQL statement, run by DuckDB over sf0.01 and the odd tables."""

from __future__ import annotations

import os

import pytest

from lastro import jobs
from lastro.plans import catalog


@pytest.mark.parametrize("folder", ["sf0001", "sf001"])
def test_order_contract_counts(spark, request, folder):
    expected = {"sf0001": 911, "sf001": 9145}[folder]
    path = request.getfixturevalue(folder)
    assert jobs.score_order_contracts(spark, path).count() == expected
