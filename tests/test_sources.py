"""Readers: landing folders, JSON Lines staging and catalog views."""

from __future__ import annotations

import os

from lastro.plans import catalog
from lastro.sources.json_records import CONTRACT_RECORD_SCHEMA, round_trip_json_lines
from tests.conftest import assert_same_rows, rows_of


def test_json_lines_round_trip_is_lossless(spark, data_root, scratch):
    loans = spark.read.parquet(os.path.join(data_root, "odd", "loan_contracts.parquet"))
    back = round_trip_json_lines(loans, os.path.join(scratch, "jsonl"), CONTRACT_RECORD_SCHEMA)
    assert back.schema == loans.schema
    assert_same_rows(rows_of(back), rows_of(loans))


def test_view_replaces_older_one(spark):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2,), (3,)], "x int")
    catalog.register_view(a, "v_test")
    catalog.register_view(b, "v_test")
    assert spark.sql("SELECT count(*) AS n FROM v_test").first().n == 2
