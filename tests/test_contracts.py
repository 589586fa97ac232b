"""Contract-document jobs against a plain-Python statement of the rules."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from lastro.plans import contracts as C

DOT = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
EARLY = "LIQUIDACAO ANTECIPADA"
AS_OF = dt.date(2022, 3, 25)


def selected(path: str) -> bool:
    prefix = "landing/contratos/"
    if not path.startswith(prefix):
        return False
    rest = path[len(prefix):]
    return "/" not in rest and ".json" in rest


def _amount_ok(v) -> bool:
    if isinstance(v, bool) or v is None:
        return False
    if isinstance(v, (int, float)):
        return True
    return isinstance(v, str) and DOT.match(v.strip(" ")) is not None


def _ydm(text):
    if not isinstance(text, str):
        return None
    parts = text.split("T", 1)[0].split("-")
    if len(parts) != 3 or not all(re.fullmatch(r"[0-9]{1,9}", p.strip(" ")) for p in parts):
        return None
    y, d, m = (int(p) for p in parts)
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def _text(v):
    if v is None:
        return "None"
    return v if isinstance(v, str) else json.dumps(v)


def plain(x: float) -> str:
    return np.format_float_positional(x, unique=True, trim="0")


def brute_label(body: str, as_of: dt.date):
    """(outcome, numero_contrato, score fields or None) by the rules."""
    try:
        doc = json.loads(body)
    except ValueError:
        return "malformed", None, None
    if not isinstance(doc, dict):
        return "malformed", None, None
    num = doc.get("numero_contrato")
    num = num if isinstance(num, int) and not isinstance(num, bool) else None
    pag = doc.get("pagamentos")
    if not isinstance(pag, list):
        return "malformed", num, None
    kept = [p for p in pag if not (isinstance(p, dict) and p.get("codigo_pagamento") == EARLY)]
    for p in kept:
        if not _amount_ok(p.get("valor_pagamento")):
            return "bad_amount", num, None
        flag = p.get("e_pagamento_nao_pactuado", None)
        if not (isinstance(flag, str) and flag == "false"):
            return "not_agreed", num, None
    if not kept:
        return "no_payments", num, None
    last = kept[-1].get("data_pagamento")
    d = _ydm(last)
    if d is None:
        return "bad_date", num, None
    if d == as_of:
        return "date_excluded", num, None
    total = 0.0
    for p in kept:
        v = p["valor_pagamento"]
        total += float(v.strip(" ")) if isinstance(v, str) else float(v)
    fields = {
        "cnpj": _text(doc.get("cnpj_empresa")),
        "data_contratacao": _text(doc.get("data_contratacao")),
        "valor_operacao": _text(doc.get("valor_operacao")),
        "data_vencimento": _text(doc.get("data_vencimento")),
        "quantidade_parcelas_pagas": _text(doc.get("quantidade_parcelas_pagas")),
        "data_pgto_ultima_parcela": last,
        "valor_pago": plain(total),
    }
    return "scored", num, fields


def _listing(spark, folder):
    return spark.read.parquet(os.path.join(folder, "contract_documents.parquet"))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_outcomes_and_scores_match_brute_force(spark, data_root, which):
    listing = _listing(spark, os.path.join(data_root, which))
    rows = listing.select("doc_path", "body").collect()
    expected = {r.doc_path: brute_label(r.body, AS_OF) for r in rows if selected(r.doc_path)}
    got = {r.doc_path: (r.outcome, r.numero_contrato) for r in C.label_contract_outcomes(listing, AS_OF).collect()}
    assert set(got) == set(expected)
    for path, (outcome, num, _) in expected.items():
        assert got[path] == (outcome, num), path
    scores = {r.doc_path: r.asDict() for r in C.score_contracts(listing, AS_OF).collect()}
    assert set(scores) == {p for p, e in expected.items() if e[0] == "scored"}
    for path, row in scores.items():
        fields = expected[path][2]
        for k, v in fields.items():
            assert row[k] == v, (path, k)
        assert row["data_pagamento"] is None and row["pontuacao"] == "1.5"
        assert row["adimplente"] == "True" and row["df1"] == ""


def _doc(payments, **top):
    body = {"numero_contrato": 1, "cnpj_empresa": "12345678000195", "valor_operacao": "1000.00",
            "data_contratacao": "2021-01-01", "data_vencimento": "2022-01-01",
            "quantidade_parcelas_pagas": "2", **top}
    if payments is not None:
        body["pagamentos"] = payments
    return json.dumps(body)


def _pay(valor="10", data="2022-10-01T00:00:00", flag="false", code="PARCELA", **drop):
    p = {"codigo_pagamento": code, "valor_pagamento": valor, "data_pagamento": data, "e_pagamento_nao_pactuado": flag}
    for k in drop:
        p.pop(k)
    return p


# Made-up contract files covering each rule; as_of is 25 March 2022.
EDGE_CASES = [
    ("two_payments", _doc([_pay("100.50"), _pay("49.50")]), "scored", "150.0"),
    ("early_ignored", _doc([_pay("100"), _pay("900", "2022-25-03", "true", EARLY)]), "scored", "100.0"),
    ("one_not_agreed", _doc([_pay(), _pay(flag="true"), _pay()]), "not_agreed", None),
    ("empty", _doc([]), "no_payments", None),
    ("only_early", _doc([_pay(code=EARLY)]), "no_payments", None),
    ("same_day", _doc([_pay(data="2022-25-03T09:30:00")]), "date_excluded", None),
    ("boolean_flag", _doc([_pay(flag=False)]), "not_agreed", None),
    ("capital_flag", _doc([_pay(flag="False")]), "not_agreed", None),
    ("null_flag", _doc([_pay(flag=None)]), "not_agreed", None),
    ("absent_flag", _doc([_pay(e_pagamento_nao_pactuado=1)]), "not_agreed", None),
    ("null_code", _doc([_pay(code=None)]), "scored", "10.0"),
    ("last_by_position", _doc([_pay(data="2022-25-03"), _pay()]), "scored", "20.0"),
    ("unpadded", _doc([_pay(data="2022-5-3")]), "scored", "10.0"),
    ("float_sum", _doc([_pay("0.1"), _pay("0.2")]), "scored", "0.30000000000000004"),
    ("iso_date", _doc([_pay(data="2022-03-25T00:00:00")]), "bad_date", None),
    ("comma_amount", _doc([_pay("1,5")]), "bad_amount", None),
    ("stops_at_first", _doc([_pay(flag="true"), _pay("1,5")]), "not_agreed", None),
    ("number_amount", _doc([_pay(15853.50), _pay(20000000)]), "scored", "20015853.5"),
    ("truncated", _doc([_pay()])[:-5], "malformed", None),
    ("no_payments_key", _doc(None), "malformed", None),
    ("top_level_array", "[" + _doc([_pay()]) + "," + _doc([_pay()]) + "]", "malformed", None),
    ("payments_not_array", _doc("x"), "malformed", None),
    ("text_number_id", _doc([_pay()], numero_contrato="7"), "scored", "10.0"),
]


def test_edge_cases(spark):
    rows = [(f"landing/contratos/{name}.json", dt.datetime(2022, 1, 1), len(body), body) for name, body, _, _ in EDGE_CASES]
    listing = spark.createDataFrame(rows, "doc_path string, modified_at timestamp_ntz, size_bytes bigint, body string")
    labels = {r.doc_path.split("/")[-1][:-5]: r for r in C.label_contract_outcomes(listing, AS_OF).collect()}
    scores = {r.doc_path.split("/")[-1][:-5]: r for r in C.score_contracts(listing, AS_OF).collect()}
    for name, body, outcome, pago in EDGE_CASES:
        assert labels[name].outcome == outcome, name
        assert brute_label(body, AS_OF)[0] == outcome, name
        if pago is not None:
            assert scores[name].valor_pago == pago, name
    assert labels["text_number_id"].numero_contrato is None
    assert labels["two_payments"].numero_contrato == 1


def test_early_settlement_never_changes_a_score(spark):
    """Law: adding an early settlement to a file never changes its row."""
    # made-up payments
    base = [_pay("12.5"), _pay("7.25", data="2022-1-2")]
    variants = [base, [_pay("999", code=EARLY, flag="true")] + base, base + [_pay("1,0", data=None, flag=None, code=EARLY)]]
    rows = [(f"landing/contratos/v{i}.json", dt.datetime(2022, 1, 1), 1, _doc(p)) for i, p in enumerate(variants)]
    listing = spark.createDataFrame(rows, "doc_path string, modified_at timestamp_ntz, size_bytes bigint, body string")
    got = [r.asDict() for r in C.score_contracts(listing, AS_OF).orderBy("doc_path").collect()]
    assert len(got) == 3
    for r in got:
        r.pop("doc_path")
    assert got[0] == got[1] == got[2]


def test_file_selection(spark):
    # made-up file names, including decoys that must not be selected
    names = ["a.json", "b.json.bak", "c.jsonl", "_e.json", "d.txt", "G.JSON", "sub/f.json"]
    rows = [(f"landing/contratos/{n}", dt.datetime(2022, 1, 1), 2, "{}") for n in names] + [
        ("elsewhere/a.json", dt.datetime(2022, 1, 1), 2, "{}")
    ]
    listing = spark.createDataFrame(rows, "doc_path string, modified_at timestamp_ntz, size_bytes bigint, body string")
    got = sorted(r.file_name for r in C.contract_file_manifest(listing).collect())
    assert got == ["_e.json", "a.json", "b.json.bak", "c.jsonl"]


def test_each_body_is_parsed_once(spark, data_root):
    listing = _listing(spark, os.path.join(data_root, "sf0.001"))
    plan = C.score_contracts(listing)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_plain_double_text_matches_shortest_repr(spark):
    vals = [150.0, 0.30000000000000004, 1e7, 14125651.48, 1.2345678e7, 123456789012.5, 1e-5, 0.000123,
            2.5e-7, -1234567.0, -0.00042, 0.0, 1e15, 9007199254740993.0, 3.14]
    df = spark.createDataFrame([(v,) for v in vals], "d double")
    from lastro.functions.text import plain_double_text

    got = [r.t for r in df.select(plain_double_text(F.col("d")).alias("t")).collect()]
    assert got == [plain(v) for v in vals]


def test_latest_documents_pick_newest_file(spark):
    # made-up deliveries: a copy, a redelivery, a broken newer file, no number
    t = dt.datetime
    rows = [
        ("landing/contratos/ct_1.json", t(2022, 1, 1), 1, _doc([_pay()], numero_contrato=1)),
        ("landing/contratos/ct_1_v2.json", t(2022, 2, 1), 1, _doc([_pay(), _pay()], numero_contrato=1)),
        ("landing/contratos/ct_1.json.bak", t(2022, 2, 1), 1, _doc([_pay()], numero_contrato=1)),
        ("landing/contratos/ct_2.json", t(2022, 1, 1), 1, _doc([_pay()], numero_contrato=2)),
        ("landing/contratos/ct_2_v2.json", t(2023, 1, 1), 1, "{broken"),
        ("landing/contratos/ct_3.json", t(2022, 1, 1), 1, _doc([_pay()], numero_contrato=None)),
    ]
    listing = spark.createDataFrame(rows, "doc_path string, modified_at timestamp_ntz, size_bytes bigint, body string")
    got = {r.numero_contrato: (r.doc_path, r.n_files) for r in C.latest_contract_documents(listing).collect()}
    assert got == {1: ("landing/contratos/ct_1_v2.json", 3), 2: ("landing/contratos/ct_2.json", 1)}
