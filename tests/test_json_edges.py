"""JSON bodies and messages at the edge of what counts as one object.

All inputs are made up for the tests.
"""

from __future__ import annotations

import decimal
import json

from pyspark.sql import functions as F

from lastro.functions.documents import parse_document
from lastro.functions.telemetry import _json_text, parse_fast
from lastro.operators.graph import connected_components
from lastro.plans.catalog import CONTRACT_COLUMNS, document_catalog_reconciliation


def test_only_exactly_one_object_is_a_contract(spark):
    one = '{"numero_contrato": 1, "valor_operacao": 20000000.00, "pagamentos": [{"valor_pagamento": 635.70}]}'
    bodies = [(0, one), (1, one + one), (2, one + "\n" + one), (3, one + " end"), (4, "[" + one + "]"), (5, None), (6, one + "," + one)]
    bodies += [(7, one + "] junk"), (8, one + "],[" + one), (9, one + '],"z":[' + one), (10, one + "} x"), (11, one + ',"z":' + one), (12, "null"), (13, "5"), (14, "")]
    df = spark.createDataFrame(bodies, "i int, body string").withColumn("doc", parse_document(F.col("body")))
    rows = df.select("i", F.col("doc").isNull().alias("bad"), "doc.valor_operacao", "doc.pagamentos.valor_pagamento").collect()
    assert {r.i for r in rows if not r.bad} == {0}
    assert (rows[0].valor_operacao, rows[0].valor_pagamento) == ("20000000.00", ["635.70"])


def test_messages_with_nan_decode_and_two_objects_do_not(spark):
    rows = [(0, '{"SNR": 1, "I1": NaN}'), (1, '{"SNR": 1}{"SNR": 2}'), (2, '{"SNR": 1}] junk'), (3, '{"SNR": 1, "a_01X": [NaN], "b": [NaN]}')]
    df = spark.createDataFrame(rows, "i int, value string").select("i", parse_fast(F.col("value"))["value"]["SNR"].alias("snr"))
    assert [r.snr for r in df.orderBy("i").collect()] == [1, None, None, 1]


def test_amounts_are_compared_exactly(spark):
    docs = [(i, "1", t) for i, t in enumerate(["10.50", "+10.5000", "10.500000000001", "10.5e0", "010.5", None])]
    loans = spark.createDataFrame([(i, decimal.Decimal("10.50"), 1) for i in range(6)], "numero_contrato long, valor_operacao decimal(18,2), carga_em int")
    for c in set(CONTRACT_COLUMNS) - set(loans.columns):
        loans = loans.withColumn(c, F.lit("1"))
    out = document_catalog_reconciliation(spark.createDataFrame(docs, "numero_contrato long, cnpj_empresa string, valor_operacao string"), loans)
    assert [r.valor_match for r in out.orderBy("numero_contrato").collect()] == [True, True, False, False, True, False]


def test_text_with_line_separators_stays_json(spark):
    text = "a\u2028b\nc"
    df = spark.createDataFrame([(text,)], "t string").select(_json_text(F.col("t")).alias("j"))
    assert json.loads(df.first().j) == text


def test_a_long_chain_is_one_component(spark):
    chain = [((i * 37) % 151, ((i + 1) * 37) % 151) for i in range(150)]
    rows = connected_components(spark.createDataFrame([*chain, (500, 501), (600, 600), (None, 3)], "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == {i: 0 for i in range(151)} | {500: 500, 501: 500}
