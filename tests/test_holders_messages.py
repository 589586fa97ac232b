"""Holder groups, message renderings and the slip amount reader."""

from __future__ import annotations

import datetime as dt
import os
import re

from pyspark.sql import functions as F

from lastro.functions.amounts import slip_amount
from lastro.functions.ids import valid_cnpj
from lastro.functions.text import dict_text, python_repr_text
from lastro.plans import contracts as C
from lastro.plans import holders as H


def _pad(a):
    return a if len(a) >= 4 else a.rjust(4, "0")


def test_holder_groups_match_union_find(spark, data_root):
    hs = spark.read.parquet(os.path.join(data_root, "sf0.01", "account_holders.parquet"))
    rows = hs.collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    accounts = set()
    for r in rows:
        acct = ("A", _pad(r.agencia), r.conta)
        accounts.add(acct)
        find(acct)
        if r.cnpj is not None:
            hid = ("H", re.sub(r"[^0-9]", "", r.cnpj))
            parent[find(acct)] = find(hid)
    comps = {}
    for n in list(parent):
        comps.setdefault(find(n), []).append(n)
    expected = {}
    for members in comps.values():
        accts = [m for m in members if m[0] == "A"]
        ids = sorted(m[1] for m in members if m[0] == "H")
        for a in accts:
            expected[(a[1], a[2])] = (ids[0] if ids else None, len(accts))
    got = {(r.agencia, r.conta): (r.group_id, r.group_accounts) for r in H.holder_groups(hs).collect()}
    assert got == expected


def test_dict_text_matches_python_repr(spark):
    # made-up field values with quotes, backslashes and control characters
    values = ["123", "it's", 'say "hi"', "both ' and \"", "back\\slash", "tab\there", "line\nbreak", "", "ção"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.t for r in df.select(python_repr_text(F.col("v")).alias("t")).collect()]
    assert got == [repr(v) for v in values]
    row = spark.createDataFrame([("1", "it's")], "a string, b string")
    text = row.select(dict_text([("a", F.col("a")), ("b", F.col("b"))]).alias("t")).first().t
    assert text == repr({"a": "1", "b": "it's"})


def test_score_messages_formats(spark, data_root):
    listing = spark.read.parquet(os.path.join(data_root, "sf0.001", "contract_documents.parquet"))
    scores = C.score_contracts(listing, "2022-03-25")
    expected = [{k: r[k] for k in C.MESSAGE_FIELDS} for r in scores.collect()]
    as_dict = [r.value for r in C.score_messages(scores, "t", "dict").collect()]
    as_json = [r.value for r in C.score_messages(scores, "t", "json").collect()]
    assert sorted(as_dict) == sorted(repr(e) for e in expected)
    import json

    assert sorted(as_json) == sorted(json.dumps(e, ensure_ascii=False, separators=(",", ":")) for e in expected)
    lines = [r.line for r in C.delimited_lines(scores).collect()]
    assert sorted(lines) == sorted(",".join(e.values()) for e in expected)


def test_slip_amount_spellings(spark):
    cases = {"333": "333.00", "1234.56": "1234.56", "1.234,56": "1234.56", "12,5": "12.50", "": None,
             None: None, "abc": None, "1.23,4": None, " 10 ": "10.00", "1234,56": "1234.56"}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: (None if r.a is None else str(r.a)) for r in df.select("v", slip_amount(F.col("v")).alias("a")).collect()}
    assert got == cases


def _cnpj_ok(text):
    d = re.sub(r"[\s./-]", "", text or "")
    if not re.fullmatch(r"[0-9]{14}", d):
        return False

    def digit(ds, ws):
        r = sum(int(x) * w for x, w in zip(ds, ws)) % 11
        return 0 if r < 2 else 11 - r

    w1 = [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]
    return digit(d[:12], w1) == int(d[12]) and digit(d[:13], [6] + w1) == int(d[13])


def test_cnpj_check_digits(spark, data_root):
    loans = spark.read.parquet(os.path.join(data_root, "odd", "loan_contracts.parquet")).select("cnpj_empresa")
    got = [(r.cnpj_empresa, r.ok) for r in loans.select("cnpj_empresa", valid_cnpj(F.col("cnpj_empresa")).alias("ok")).collect()]
    assert got and all(ok == _cnpj_ok(c) for c, ok in got)
    assert any(ok for _, ok in got)


def test_current_holders_clean_names(spark):
    t = dt.datetime
    # made-up holder versions: old dirty name, newer NFD-accented name with extra spaces
    rows = [("417", "1", "12.345.678/0001-95", "OLD", t(2020, 1, 1)),
            ("0417", "1", "12345678000195", "  Cerámica   Boa  ", t(2021, 1, 1))]
    df = spark.createDataFrame(rows, "agencia string, conta string, cnpj string, nome string, atualizado_em timestamp_ntz")
    got = H.current_holders(df).collect()
    assert [(r.agencia, r.cnpj, r.nome) for r in got] == [("0417", "12345678000195", "Cer\u00e1mica Boa")]


def test_dict_text_holds_the_rendering_once(spark):
    def size(n):
        return str(dict_text([(f"f{i}", F.col(f"c{i}")) for i in range(n)])).count("contains")

    assert size(10) == size(1) > 0
