"""Reports over contract files against plain-Python statements of them."""

from __future__ import annotations

import decimal
import json
import os
from collections import defaultdict

import pytest

from lastro import jobs
from lastro.plans import catalog
from tests.conftest import assert_same_rows, duck, rows_of
from tests.test_contracts import EARLY, DOT, _ydm, brute_label, selected

CENT = decimal.Decimal("0.01")


class Written(float):
    """A JSON number that keeps its spelling in the file."""

    def __new__(cls, text):
        number = super().__new__(cls, text)
        number.text = text
        return number

    def __repr__(self):
        return self.text


def _field_text(v):
    """The text of a JSON value in a text field; numbers as written."""
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float):
        return repr(v)
    if isinstance(v, int):
        return str(v)
    return json.dumps(v, separators=(",", ":"))


def brute_document(body):
    try:
        doc = json.loads(body, parse_float=Written)
    except ValueError:
        doc = None
    if not isinstance(doc, dict):
        return {"malformed": True}
    num = doc.get("numero_contrato")
    out = {"malformed": False, "numero_contrato": num if isinstance(num, int) and not isinstance(num, bool) else None}
    for k in ("cnpj_empresa", "valor_operacao", "data_contratacao", "data_vencimento", "quantidade_parcelas_pagas"):
        out[k] = _field_text(doc.get(k))
    pag = doc.get("pagamentos")
    if isinstance(pag, list):
        assert all(isinstance(p, dict) for p in pag)
        out["pagamentos"] = [
            (
                _field_text(p.get("codigo_pagamento")),
                _field_text(p.get("valor_pagamento")),
                _field_text(p.get("data_pagamento")),
                None if "e_pagamento_nao_pactuado" not in p else p["e_pagamento_nao_pactuado"] == "false",
            )
            for p in pag
        ]
    else:
        out["pagamentos"] = None
    return out


def _cents(text):
    if text is None or not DOT.match(text.strip(" ")):
        return None
    return decimal.Decimal(text.strip(" ")).quantize(CENT, rounding=decimal.ROUND_HALF_UP)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def files(spark, folder):
    listing = spark.read.parquet(os.path.join(folder, "contract_documents.parquet")).collect()
    out = []
    for r in listing:
        if selected(r.doc_path):
            out.append((r.doc_path, r.modified_at, brute_document(r.body), r.body))
    return out


def _latest(files):
    best = {}
    count = defaultdict(int)
    for path, mod, d, _ in files:
        if d["malformed"] or d["numero_contrato"] is None:
            continue
        n = d["numero_contrato"]
        count[n] += 1
        if n not in best or (mod, path) > (best[n][1], best[n][0]):
            best[n] = (path, mod, d)
    return best, count


def _lines(path, d):
    for i, (code, valor, data, flag) in enumerate(d["pagamentos"] or [], start=1):
        yield (path, i, d["numero_contrato"], d["cnpj_empresa"], code, _cents(valor), data, _ydm(data), flag)


def test_read_contract_documents(spark, folder, files):
    expected = []
    for path, _, d, _ in files:
        if d["malformed"]:
            expected.append((path, True, None, None, None, None, None, None, None))
        else:
            expected.append((path, False, d["numero_contrato"], d["cnpj_empresa"], d["valor_operacao"], d["data_contratacao"],
                             d["data_vencimento"], d["quantidade_parcelas_pagas"],
                             None if d["pagamentos"] is None else tuple(tuple(p) for p in d["pagamentos"])))
    assert_same_rows(rows_of(jobs.read_contract_documents(spark, folder)), expected)


def test_contract_payment_lines(spark, folder, files):
    expected = [line for path, _, d, _ in files if not d["malformed"] for line in _lines(path, d)]
    assert_same_rows(rows_of(jobs.contract_payment_lines(spark, folder)), expected)


def test_latest_contract_documents(spark, folder, files):
    best, count = _latest(files)
    expected = [(n, p, m, count[n]) for n, (p, m, _) in best.items()]
    assert_same_rows(rows_of(jobs.latest_contract_documents(spark, folder)), expected)


def test_latest_file_reports(spark, folder, files):
    best, _ = _latest(files)
    lines = [line for n, (p, _, d) in best.items() for line in _lines(p, d)]
    early = defaultdict(lambda: [set(), 0, decimal.Decimal(0)])
    punct = defaultdict(lambda: [0, 0])
    month = defaultdict(lambda: [0, 0, decimal.Decimal(0)])
    for (_, _, num, cnpj, code, valor, _, date, flag) in lines:
        if code == EARLY:
            e = early[cnpj]
            e[0].add(num)
            e[1] += 1
            e[2] += valor or 0
        else:
            punct[num][0] += 1
            punct[num][1] += 0 if flag is True else 1
        if date is not None:
            m = month[date.replace(day=1)]
            m[0] += 1
            m[1] += code == EARLY
            m[2] += valor or 0
    assert_same_rows(rows_of(jobs.early_settlement_summary(spark, folder)),
                     [(c, len(v[0]), v[1], v[2]) for c, v in early.items()])
    assert_same_rows(rows_of(jobs.payment_punctuality(spark, folder)),
                     [(n, k, b, b / k) for n, (k, b) in punct.items()])
    assert_same_rows(rows_of(jobs.monthly_payment_volume(spark, folder)),
                     [(m, v[0], v[1], v[2]) for m, v in month.items()])


def test_document_catalog_reconciliation(spark, folder, files):
    best, _ = _latest(files)
    cols, cur = duck(folder, catalog.CURRENT_CONTRACTS_SQL)
    cat = {r[0]: dict(zip(cols, r)) for r in cur}

    def digits(t):
        return None if t is None else "".join(ch for ch in t if ch.isdigit())

    expected = []
    for n in set(best) | set(cat):
        if n in best and n in cat:
            d = best[n][2]
            v = d["valor_operacao"]
            v = decimal.Decimal(v.strip(" ")) if v is not None and DOT.match(v.strip(" ")) else None
            cm = digits(d["cnpj_empresa"]) == digits(cat[n]["cnpj_empresa"]) if d["cnpj_empresa"] is not None else False
            expected.append((n, True, True, bool(cm), v is not None and v == cat[n]["valor_operacao"]))
        else:
            expected.append((n, n in best, n in cat, None, None))
    assert_same_rows(rows_of(jobs.document_catalog_reconciliation(spark, folder)), expected)


def test_company_score_summary(spark, folder, files):
    import datetime as dt

    today = dt.date.today()
    agg = defaultdict(lambda: [0, 0.0])
    for path, _, _, body in files:
        outcome, _, fields = brute_label(body, today)
        if outcome == "scored":
            a = agg[fields["cnpj"]]
            a[0] += 1
            a[1] += float(fields["valor_pago"])
    assert_same_rows(rows_of(jobs.company_score_summary(spark, folder)), [(c, n, t) for c, (n, t) in agg.items()])
