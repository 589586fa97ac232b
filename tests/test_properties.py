"""Randomly generated contract files against the plain-Python rules."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from lastro.plans import contracts as C
from tests.test_contracts import AS_OF, EARLY, brute_label

# Made-up payment fields, mixing valid and broken spellings.
AMOUNTS = st.one_of(
    st.decimals(min_value=0, max_value=10**7, places=2, allow_nan=False).map(str),
    st.floats(min_value=0, max_value=1e6, allow_nan=False).map(lambda x: round(x, 2)),
    st.integers(min_value=0, max_value=10**6),
    st.sampled_from(["1,5", "", " 10 ", "abc", "1e3", None, True]),
)
FLAGS = st.sampled_from(["false", "true", "False", False, None, "FALSE"])
CODES = st.sampled_from(["PARCELA", EARLY, "liquidacao antecipada", None])
DATES = st.one_of(
    st.dates(min_value=dt.date(2019, 1, 1), max_value=dt.date(2024, 12, 31)).map(
        lambda d: f"{d.year}-{d.day}-{d.month}"
    ),
    st.dates(min_value=dt.date(2019, 1, 1), max_value=dt.date(2024, 12, 31)).map(
        lambda d: f"{d.year}-{d.day:02d}-{d.month:02d}T10:00:00"
    ),
    st.sampled_from(["2022-25-03", "2022-03-25", "2021-30-02", None, "x"]),
)


@st.composite
def payment(draw):
    p = {"codigo_pagamento": draw(CODES), "valor_pagamento": draw(AMOUNTS), "data_pagamento": draw(DATES)}
    if draw(st.booleans()):
        p["e_pagamento_nao_pactuado"] = draw(FLAGS)
    return p


@st.composite
def document(draw):
    doc = {"numero_contrato": draw(st.one_of(st.integers(1, 10**12), st.none(), st.just("7"))),
           "cnpj_empresa": draw(st.one_of(st.text(alphabet="0123456789./-", max_size=18), st.none()))}
    if draw(st.integers(0, 9)) > 0:
        doc["pagamentos"] = draw(st.lists(payment(), max_size=6))
    text = json.dumps(doc)
    if draw(st.integers(0, 19)) == 0:
        text = text[: len(text) // 2]
    return text


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(document(), min_size=50, max_size=200))
def test_random_documents_follow_the_rules(spark, bodies):
    rows = [(f"landing/contratos/r{i}.json", dt.datetime(2022, 1, 1), len(b), b) for i, b in enumerate(bodies)]
    listing = spark.createDataFrame(rows, "doc_path string, modified_at timestamp_ntz, size_bytes bigint, body string")
    expected = {f"landing/contratos/r{i}.json": brute_label(b, AS_OF) for i, b in enumerate(bodies)}
    got = {r.doc_path: (r.outcome, r.numero_contrato) for r in C.label_contract_outcomes(listing, AS_OF).collect()}
    assert got == {k: (v[0], v[1]) for k, v in expected.items()}
    for r in C.score_contracts(listing, AS_OF).collect():
        fields = expected[r.doc_path][2]
        assert r.valor_pago == fields["valor_pago"] and r.cnpj == fields["cnpj"]


# Made-up telemetry values: each field drawn from several JSON types.
ANY_SCALAR = st.one_of(
    st.integers(-(2**40), 2**40),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.text(max_size=5),
    st.booleans(),
    st.none(),
)


@st.composite
def telemetry_value(draw):
    from lastro.functions import telemetry as TM

    obj = {}
    for name, kind in TM.PAYLOAD_FIELDS:
        if draw(st.integers(0, 14)) == 0:
            continue
        if kind == "timestamp_object":
            obj[name] = draw(st.one_of(st.fixed_dictionaries({"$date": ANY_SCALAR}), ANY_SCALAR))
        elif kind == "double_array":
            obj[name] = draw(st.one_of(st.lists(st.one_of(st.floats(allow_nan=False, allow_infinity=False), st.integers(-5, 5), st.none()), max_size=5), st.lists(ANY_SCALAR, max_size=3), ANY_SCALAR))
        else:
            obj[name] = draw(ANY_SCALAR)
    if draw(st.booleans()):
        obj["fw"] = "1.2"
    text = json.dumps(obj)
    roll = draw(st.integers(0, 19))
    if roll == 0:
        return None
    if roll == 1:
        return text[: len(text) // 2]
    if roll == 2 and '"I1": ' in text:
        return text.replace('"I1": ', '"I1": NaN, "x": ', 1)
    return text


@settings(
    max_examples=8,
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large, HealthCheck.filter_too_much],
)
@given(st.lists(telemetry_value(), min_size=20, max_size=80))
def test_random_telemetry_follows_the_rules(spark, values):
    from lastro.plans import telemetry as P
    from tests.conftest import assert_same_rows, rows_of
    from tests.test_telemetry import brute_decode, brute_reason

    rows = [(0, i, v, dt.datetime(2024, 1, 1)) for i, v in enumerate(values)]
    msgs = spark.createDataFrame(rows, "msg_partition int, msg_offset bigint, value string, received_at timestamp_ntz")
    assert_same_rows(rows_of(P.decode_telemetry(msgs)), [brute_decode(v) for v in values])
    expected = [(0, i, brute_reason(v), v) for i, v in enumerate(values) if brute_reason(v) is not None]
    assert_same_rows(rows_of(P.quarantine_telemetry(msgs)), expected)
    encoded = P.encode_telemetry(msgs).select(F.col("payload_json").alias("value"), "msg_partition", "msg_offset")
    valid = [brute_decode(v) for v in values if brute_reason(v) is None]
    assert_same_rows(rows_of(P.decode_telemetry(encoded)), valid)


# Made-up slip amounts and due dates in the spellings slips use, plus junk.
SLIP_AMOUNTS = st.one_of(
    st.decimals(min_value=0, max_value=10**7, places=2, allow_nan=False).map(str),
    st.decimals(min_value=0, max_value=10**7, places=2, allow_nan=False).map(
        lambda d: f"{d:,.2f}".replace(",", "X").replace(".", ",").replace("X", ".")
    ),
    st.integers(0, 10**6).map(str),
    st.text(alphabet="0123456789.,- ", max_size=8),
    st.none(),
)
SLIP_DATES = st.one_of(
    st.dates(min_value=dt.date(2018, 1, 1), max_value=dt.date(2025, 12, 31)).map(lambda d: f"{d.day}/{d.month}/{d.year}"),
    st.dates(min_value=dt.date(2018, 1, 1), max_value=dt.date(2025, 12, 31)).map(lambda d: d.strftime("%d/%m/%Y")),
    st.dates(min_value=dt.date(2018, 1, 1), max_value=dt.date(2025, 12, 31)).map(lambda d: d.isoformat()),
    st.tuples(st.integers(0, 40), st.integers(0, 14), st.integers(1990, 2030)).map(lambda t: f"{t[0]}/{t[1]}/{t[2]}"),
    st.text(alphabet="0123456789/-", max_size=10),
    st.none(),
)


def _py_amount(v):
    import decimal
    import re

    if v is None:
        return None
    t = v.strip(" ")
    if "," in t:
        if not re.fullmatch(r"[+-]?[0-9]{1,3}(\.?[0-9]{3})*,[0-9]+", t):
            return None
        t = t.replace(".", "").replace(",", ".")
    elif not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return None
    return decimal.Decimal(t).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)


def _py_slip_date(v):
    import re

    if v is None:
        return None
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", v)
    try:
        if m:
            return dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1)))
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
            return dt.date(int(v[:4]), int(v[5:7]), int(v[8:]))
    except ValueError:
        return None
    return None


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(st.tuples(SLIP_AMOUNTS, SLIP_DATES), min_size=50, max_size=300))
def test_random_slip_amounts_and_dates(spark, pairs):
    from lastro.functions.amounts import slip_amount
    from lastro.functions.dates import parse_slip_date

    df = spark.createDataFrame(pairs, "valor string, data string")
    got = df.select(slip_amount(F.col("valor")).alias("a"), parse_slip_date(F.col("data")).alias("d")).collect()
    assert [(r.a, r.d) for r in got] == [(_py_amount(a), _py_slip_date(d)) for a, d in pairs]
