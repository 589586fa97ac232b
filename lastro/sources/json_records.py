"""JSON Lines staging: write rows as one JSON object per line and load
them back under a declared schema (never an inferred one)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CONTRACT_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("numero_contrato", T.LongType()),
        T.StructField("cnpj_empresa", T.StringType()),
        T.StructField("data_contratacao", T.StringType()),
        T.StructField("data_vencimento", T.StringType()),
        T.StructField("valor_operacao", T.DecimalType(18, 2)),
        T.StructField("valor_bonus_relacionamento", T.DecimalType(18, 2)),
        T.StructField("quantidade_parcelas_pagas", T.IntegerType()),
        T.StructField("codigo_modalidade", T.StringType()),
        T.StructField("nome_modalidade", T.StringType()),
        T.StructField("agencia_cliente", T.StringType()),
        T.StructField("conta_cliente", T.StringType()),
        T.StructField("digito_conta_cliente", T.StringType()),
        T.StructField("carga_em", T.TimestampNTZType()),
        T.StructField("inadimplente_12m", T.ByteType()),
    ]
)

# Timestamps are written with microseconds and no zone so they read back
# exactly; decimals are written as JSON numbers in plain notation.
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "encoding": "UTF-8"}


def write_json_lines(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**JSON_OPTIONS).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**JSON_OPTIONS).option("mode", "FAILFAST").json(path)


def round_trip_json_lines(df: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Stage ``df`` as JSON Lines at ``path`` and read it back under
    ``schema``."""
    write_json_lines(df, path)
    return read_json_lines(df.sparkSession, path, schema)
