"""Reports that combine contract files with the catalog, holders and slips."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lastro import jobs
from lastro.plans import catalog, contracts, risk
from tests.conftest import assert_same_rows, duck, rows_of
from tests.test_catalog_telemetry_reports import _exact_quantile_ok
from tests.test_contract_reports import _latest, _lines, brute_document
from tests.test_contracts import EARLY, brute_label, selected



@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf001(request, data_root):
    """Run these checks on the regular and on the odd (dirty) tables."""
    return os.path.join(data_root, request.param)


def _digits(t):
    return None if t is None else re.sub(r"[^0-9]", "", t)


def _listing_files(spark, folder):
    rows = spark.read.parquet(os.path.join(folder, "contract_documents.parquet")).collect()
    return [(r.doc_path, r.modified_at, brute_document(r.body), r.body) for r in rows if selected(r.doc_path)]


def test_duplicate_documents(spark, sf001):
    sql = """
    WITH f AS (SELECT doc_path, body FROM contract_documents
               WHERE starts_with(doc_path, 'landing/contratos/') AND strpos(substr(doc_path, 19), '/') = 0
                 AND strpos(substr(doc_path, 19), '.json') > 0),
    g AS (SELECT body, min(doc_path) AS group_path, count(*) AS group_size FROM f GROUP BY body HAVING count(*) >= 2)
    SELECT f.doc_path, g.group_path, g.group_size FROM f JOIN g USING (body)
    """
    _, expected = duck(sf001, sql)
    assert_same_rows(rows_of(jobs.duplicate_contract_documents(spark, sf001)), expected)


def test_outcome_counts_by_branch(spark, sf001):
    today = dt.date.today()
    cols, cur = duck(sf001, catalog.CURRENT_CONTRACTS_SQL)
    branch = {r[0]: r[cols.index("agencia_cliente")] for r in cur}
    counts = defaultdict(int)
    for path, _, _, body in _listing_files(spark, sf001):
        outcome, num, _ = brute_label(body, today)
        counts[(branch.get(num), outcome)] += 1
    assert_same_rows(rows_of(jobs.outcome_counts_by_branch(spark, sf001)), [(b, o, n) for (b, o), n in counts.items()])


def test_payment_quantiles_by_product(spark, sf001):
    files = _listing_files(spark, sf001)
    best, _ = _latest(files)
    cols, cur = duck(sf001, catalog.CURRENT_CONTRACTS_SQL)
    code = {r[0]: (r[cols.index("codigo_modalidade")] or None) for r in cur}
    groups = defaultdict(list)
    for n, (p, _, d) in best.items():
        c = code.get(n)
        if c is None:
            continue
        for line in _lines(p, d):
            if line[4] != EARLY and line[5] is not None:
                groups[c.strip(" ")].append(float(line[5]))
    got = {r.codigo_modalidade: r for r in jobs.approx_payment_quantiles_by_product(spark, sf001).collect()}
    assert set(got) == set(groups)
    for c, vals in groups.items():
        assert got[c].n_lines == len(vals)
        _exact_quantile_ok(vals, 0.5, got[c].p50)
        _exact_quantile_ok(vals, 0.9, got[c].p90)


def test_export_scores_by_year(spark, sf0001, scratch):
    target = f"{scratch}/by-year"
    n_first = jobs.export_scores_by_year(spark, sf0001, target, as_of="2020-06-30").count()
    again = jobs.export_scores_by_year(spark, sf0001, target, as_of="2020-06-30")
    scores = contracts.score_contracts(spark.read.parquet(os.path.join(sf0001, "contract_documents.parquet")), "2020-06-30")
    year = F.when(F.substring("data_contratacao", 1, 4).rlike("^[0-9]{4}$"), F.substring("data_contratacao", 1, 4).cast("int"))
    assert again.count() == n_first == scores.count()
    assert_same_rows(rows_of(again.select(*contracts.SCORE_COLUMNS, "ano")), rows_of(scores.withColumn("ano", year)))
    assert any(n.startswith("ano=") for n in os.listdir(target))


def test_same_day_variant(spark, sf001):
    listing = spark.read.parquet(os.path.join(sf001, "contract_documents.parquet"))
    labels = contracts.label_contract_outcomes(listing, "2100-01-01")
    assert labels.where(F.col("outcome") == "date_excluded").count() == 0
    some = contracts.labelled(listing).where(F.col("outcome") == "scored").select("last_text").first().last_text
    parts = some.split("T")[0].split("-")
    as_of = dt.date(int(parts[0]), int(parts[2]), int(parts[1]))
    same = contracts.score_contracts(listing, as_of, keep="same_day")
    excluded = contracts.label_contract_outcomes(listing, as_of).where(F.col("outcome") == "date_excluded")
    assert same.count() == excluded.count() > 0
    assert sorted(r.doc_path for r in same.collect()) == sorted(r.doc_path for r in excluded.collect())


def test_default_risk_model_quality(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.1")
    loans = spark.read.parquet(os.path.join(folder, "loan_contracts.parquet"))
    products = spark.read.parquet(os.path.join(folder, "product_types.parquet"))
    scores = risk.default_risk_model(loans, products, f"{scratch}/model")
    held = catalog.current_contracts(loans).where(F.col("numero_contrato") % 5 == 0)
    assert scores.count() == held.count() >= 1000
    assert scores.where((F.col("p_default") < 0) | (F.col("p_default") > 1)).count() == 0
    assert risk.held_out_auc(loans, products, scores) >= 0.62
    again = risk.default_risk_model(loans, products, f"{scratch}/model2")
    a = {r.numero_contrato: r.p_default for r in scores.collect()}
    b = {r.numero_contrato: r.p_default for r in again.collect()}
    assert a == b
