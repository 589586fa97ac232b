"""Contract documents: the declared JSON schema and the per-file rules.

A contract document is one JSON object per file::

    {"numero_contrato": 41..., "cnpj_empresa": "...", "valor_operacao": "...",
     "data_contratacao": "...", "data_vencimento": "...",
     "quantidade_parcelas_pagas": "...",
     "pagamentos": [{"codigo_pagamento": "PARCELA", "valor_pagamento": "10.5",
                     "data_pagamento": "2022-25-03T09:30:00",
                     "e_pagamento_nao_pactuado": "false"}, ...]}

The body is parsed once with ``from_json`` under a declared schema; fields
the jobs never read (free-text remarks, channel) are skipped by the parser.
The agreement flag is read as VARIANT so that the JSON text ``"false"`` can
be told apart from the boolean ``false``, JSON null and an absent field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lastro.functions.amounts import is_dot_decimal
from lastro.functions.bind import let
from lastro.functions.json import parse_object

EARLY_SETTLEMENT = "LIQUIDACAO ANTECIPADA"

PAYMENT_SCHEMA = T.StructType(
    [
        T.StructField("codigo_pagamento", T.StringType()),
        T.StructField("valor_pagamento", T.StringType()),
        T.StructField("data_pagamento", T.StringType()),
        T.StructField("e_pagamento_nao_pactuado", T.VariantType()),
    ]
)

DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("numero_contrato", T.LongType()),
        T.StructField("cnpj_empresa", T.StringType()),
        T.StructField("valor_operacao", T.StringType()),
        T.StructField("data_contratacao", T.StringType()),
        T.StructField("data_vencimento", T.StringType()),
        T.StructField("quantidade_parcelas_pagas", T.StringType()),
        T.StructField("pagamentos", T.ArrayType(PAYMENT_SCHEMA)),
    ]
)

TEXT_FIELDS = [
    "cnpj_empresa",
    "valor_operacao",
    "data_contratacao",
    "data_vencimento",
    "quantidade_parcelas_pagas",
]


# A JSON number in a field that is read as text.
BARE_NUMBER = (
    r'("(?:' + "|".join([*TEXT_FIELDS, "codigo_pagamento", "valor_pagamento", "data_pagamento"]) + r')"\s*:\s*)'
    r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])"
)


def parse_document(body: Column) -> Column:
    """Parse a body under ``DOCUMENT_SCHEMA``.

    Fields of an unexpected JSON type come back NULL while the others are
    still read; text fields keep a JSON number as it is written.  A body that
    is not exactly one JSON object gives NULL.
    """
    return let(F.regexp_replace(body, BARE_NUMBER, r'$1"$2"'), lambda text: parse_object(text, DOCUMENT_SCHEMA)["value"])


def flag_false(flag: Column) -> Column:
    """True when the flag is exactly the JSON text ``false``; false for any
    other value (boolean false, ``False``, JSON null); NULL when absent."""
    return F.when(flag.isNotNull(), F.to_json(flag) == F.lit('"false"'))


def typed_payments(pagamentos: Column) -> Column:
    """Payments with the agreement flag reduced to ``flag_false``."""
    return F.transform(
        pagamentos,
        lambda p: F.struct(
            p["codigo_pagamento"].alias("codigo_pagamento"),
            p["valor_pagamento"].alias("valor_pagamento"),
            p["data_pagamento"].alias("data_pagamento"),
            flag_false(p["e_pagamento_nao_pactuado"]).alias("flag_false"),
        ),
    )


def is_early_settlement(p: Column) -> Column:
    """An early settlement is coded exactly ``LIQUIDACAO ANTECIPADA``; a
    NULL code is an ordinary payment."""
    return p["codigo_pagamento"].eqNullSafe(EARLY_SETTLEMENT)


def scan_payments(pagamentos: Column) -> Column:
    """One left-to-right pass over the (typed) payments, skipping early
    settlements, giving ``n_kept`` (payments kept), ``failure`` (the first
    failing kept payment decides: an amount that is not a dot-decimal
    number gives ``bad_amount``, else a flag other than the text ``false``
    gives ``not_agreed``; NULL if none fails), ``total`` (kept amounts added
    as doubles in order) and ``last_text`` (date text of the last kept
    payment)."""
    init = F.struct(
        F.lit(0).alias("n_kept"),
        F.lit(None).cast("string").alias("failure"),
        F.lit(0.0).alias("total"),
        F.lit(None).cast("string").alias("last_text"),
    )

    def step(acc: Column, p: Column) -> Column:
        failure = F.when(~is_dot_decimal(p["valor_pagamento"]), F.lit("bad_amount")).when(
            ~F.coalesce(p["flag_false"], F.lit(False)), F.lit("not_agreed")
        )
        kept = F.struct(
            (acc["n_kept"] + 1).alias("n_kept"),
            F.coalesce(acc["failure"], failure).alias("failure"),
            # the total is only used when no payment failed, i.e. when every
            # kept amount is dot-decimal text, so a plain cast suffices
            (acc["total"] + F.trim(p["valor_pagamento"]).try_cast("double")).alias("total"),
            p["data_pagamento"].alias("last_text"),
        )
        return F.when(is_early_settlement(p), acc).otherwise(kept)

    return F.aggregate(pagamentos, init, step)
