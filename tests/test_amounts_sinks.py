"""Amounts to the cent, folders and tables read back, and nested bonus records."""

from __future__ import annotations

import decimal

from pyspark.sql import functions as F

from lastro import jobs
from lastro.functions.amounts import dot_decimal_cents, slip_amount
from lastro.plans import catalog
from lastro.plans.contracts import label_contract_outcomes
from lastro.plans.telemetry import archive_telemetry_by_day, telemetry_gaps
from lastro.sources.tables import load

MESSAGES = "foo string, value string, msg_partition int, msg_offset bigint, received_at timestamp_ntz"


def _cents(text: str):
    with decimal.localcontext(prec=200):
        exact = decimal.Decimal(text).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    return exact if abs(exact) < 10**16 else None


def test_amounts_are_rounded_once(spark):
    texts = [
        "0.00499999999999", "0.005", "-0.005", "2.675", "1234567890123456.785", "99999999999999999", "7.", ".995",
        "1.5e3", "12345e-4", "4.99999999999999e-3", "0.0000123E5", "5E-1", "-1e2", "1e30", "1e-99", "0e99", "+00012.345e1",
        "1." + "0" * 60 + "1",
    ]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", dot_decimal_cents(F.col("t")).alias("c"))
    for row in got.collect():
        assert row.c == _cents(row.t), row.t


def test_slip_amounts_are_rounded_once(spark):
    # made-up amounts in both spellings
    texts = {"1.234,56499999999999": "1234.56", "0,00499999999999": "0.00", "0.00499999999999": "0.00", "1.234,565": "1234.57"}
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", slip_amount(F.col("t")).alias("c"))
    assert {r.t: str(r.c) for r in got.collect()} == texts


def test_archive_of_no_messages_and_of_messages_without_a_day(spark, scratch):
    empty = archive_telemetry_by_day(spark.createDataFrame([], MESSAGES), f"{scratch}/none")
    assert empty.count() == 0 and dict(empty.dtypes)["event_date"] == "date"
    undated = spark.createDataFrame([("k", '{"SNR":1}', 0, 1, None)], MESSAGES)  # made-up message
    back = archive_telemetry_by_day(undated, f"{scratch}/undated")
    assert dict(back.dtypes)["event_date"] == "date"
    assert [(r.SNR, r.event_date) for r in back.collect()] == [(1, None)]


def test_archive_has_one_file_per_day(spark, sf0001, scratch):
    back = archive_telemetry_by_day(load(spark, sf0001, "telemetry_messages").repartition(8), f"{scratch}/days")
    days = back.select("event_date").distinct().count()
    assert len(back.inputFiles()) <= days + 8


def test_gaps_inside_and_across_hours(spark):
    minutes = [0, 5, 50, 55, 130, 131]
    rows = [("k", f'{{"_id":"{i}","SNR":7,"Timestamp":{{"$date":{m * 60_000}}}}}', 0, i, None) for i, m in enumerate(minutes)]
    gaps = telemetry_gaps(spark.createDataFrame(rows, MESSAGES))  # made-up messages
    assert sorted(r.gap_s for r in gaps.collect()) == [45 * 60.0, 75 * 60.0]
    plan = gaps._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD") + plan.count("LocalRelation") == 1 and "a_01X" not in plan


def test_newest_files_carry_no_payments(spark, sf0001):
    plan = jobs.latest_contract_documents(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "max_by" in plan and "flag_false" not in plan


def test_scores_as_a_named_table(spark, sf0001, scratch):
    for run in "ab":
        jobs.store_company_scores(spark, sf0001, "company_scores_test", f"{scratch}/{run}")
    wanted = jobs.company_score_summary(spark, sf0001)
    assert sorted(spark.sql("SELECT * FROM company_scores_test").collect()) == sorted(wanted.collect())


def test_files_that_are_not_scored_are_quarantined(spark, sf0001, scratch):
    labels = jobs.label_contract_outcomes(spark, sf0001, quarantine=f"{scratch}/q")
    kept_back = spark.read.parquet(f"{scratch}/q")
    assert 0 < kept_back.count() == labels.where("outcome <> 'scored'").count()
    assert labels.exceptAll(label_contract_outcomes(load(spark, sf0001, "contract_documents"))).count() == 0


def test_bonus_records_are_nested_text(spark, sf0001):
    flat = load(spark, sf0001, "loan_contracts").select(
        "cnpj_empresa", "codigo_modalidade", "nome_modalidade", "conta_cliente", F.col("valor_operacao").cast("string")
    )
    item = "item_bonus_relacionamento"
    nested = jobs.bonus_records(spark, sf0001).select(
        "codigo_cnpj_utilizacao_bonus_relacionamento",
        f"{item}.nome_tipo_bonus_relacionamento",
        f"{item}.codigo_tipo_bonus_relacionamento",
        f"{item}.detalhe_bonus_relacionamento.conta",
        f"{item}.valor_total_detalhe_bonus_relacionamento",
    )
    assert flat.exceptAll(nested).count() == 0 == nested.exceptAll(flat).count()


def test_a_text_branch_only_matches_itself(spark):
    holders = spark.createDataFrame([("0417", "1", "1")], "agencia string, conta string, cnpj string")  # made-up account
    loans = spark.createDataFrame([(n, b, "1", "1", n) for n, b in enumerate(["417", "#417", "=417"])],
                                  "numero_contrato long, agencia_cliente string, conta_cliente string, cnpj_empresa string, carga_em long")
    for c in catalog.CONTRACT_COLUMNS:
        if c not in loans.columns:
            loans = loans.withColumn(c, F.lit(None).cast("string"))
    found = catalog.contracts_with_holders(loans, holders)
    assert {r.agencia_cliente: r.holder_found for r in found.collect()} == {"417": True, "#417": False, "=417": False}
