"""Relationship-bonus records: flat catalog rows reshaped into nested
records, one per row, in a single projection (no shuffle, nothing sent
to the driver)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()

BONUS_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("codigo_cnpj_utilizacao_bonus_relacionamento", S),
        T.StructField("data_contratacao", S),
        T.StructField(
            "item_bonus_relacionamento",
            T.StructType(
                [
                    T.StructField("codigo_tipo_bonus_relacionamento", S),
                    T.StructField("nome_tipo_bonus_relacionamento", S),
                    T.StructField(
                        "detalhe_bonus_relacionamento",
                        T.StructType([T.StructField("agencia", S), T.StructField("conta", S), T.StructField("digito", S)]),
                    ),
                    T.StructField("valor_total_detalhe_bonus_relacionamento", S),
                ]
            ),
        ),
    ]
)


def _text(name: str, null_text: str | None):
    c = F.col(name).cast("string")
    return c if null_text is None else F.coalesce(c, F.lit(null_text))


def build_bonus_records(contracts: DataFrame, swap_code_and_name: bool = True, null_text: str | None = None) -> DataFrame:
    """One nested bonus record per flat contract row.

    By default the bonus *code* is filled from the product name and the
    *name* from the product code, the layout existing consumers read;
    ``swap_code_and_name=False`` uncrosses them.  Every leaf is text; ``null_text`` (e.g. ``"None"``) replaces
    missing values if consumers expect a placeholder.  The result is
    conformed to ``BONUS_RECORD_SCHEMA`` by name at every depth.
    """
    code, name = ("nome_modalidade", "codigo_modalidade") if swap_code_and_name else ("codigo_modalidade", "nome_modalidade")

    def t(c: str):
        return _text(c, null_text)

    nested = contracts.select(
        t("cnpj_empresa").alias("codigo_cnpj_utilizacao_bonus_relacionamento"),
        t("data_contratacao").alias("data_contratacao"),
        F.struct(
            t(code).alias("codigo_tipo_bonus_relacionamento"),
            t(name).alias("nome_tipo_bonus_relacionamento"),
            F.struct(
                t("agencia_cliente").alias("agencia"),
                t("conta_cliente").alias("conta"),
                t("digito_conta_cliente").alias("digito"),
                t("valor_operacao").alias("valor_bonus_relacionamento"),
            ).alias("detalhe_bonus_relacionamento"),
            t("valor_operacao").alias("valor_total_detalhe_bonus_relacionamento"),
        ).alias("item_bonus_relacionamento"),
    )
    return nested.to(BONUS_RECORD_SCHEMA)
