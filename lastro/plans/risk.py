"""Twelve-month default risk from catalog attributes (Spark ML).

Rows are the current contracts.  Contracts whose number is divisible by
``holdout_mod`` are held out (never sampled), the rest train a gradient
boosted tree pipeline, which is saved and then scores the held-out set.
Training is distributed by Spark ML and repeatable for a fixed seed.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.functions.dates import parse_iso_date
from lastro.functions.ids import valid_cnpj
from lastro.functions.text import digits_only
from lastro.operators.stored import stored
from lastro.plans.catalog import current_contracts

LABEL = "inadimplente_12m"
NUMERIC = [
    "valor_operacao_d",
    "valor_bonus_d",
    "bonus_ratio",
    "parcelas",
    "parcelas_missing",
    "term_months",
    "term_missing",
    "prazo_max_meses_d",
    "term_over_max",
    "signing_year",
    "signing_month",
    "cnpj_valid",
    "product_known",
    "digit_missing",
    "company_contracts",
]
CATEGORICAL = ["familia_c", "codigo_c"]
CONTRACTS_PER_TASK = 50_000


def features(loans: DataFrame, products: DataFrame) -> DataFrame:
    """Model features for every current contract (label kept alongside)."""
    company = digits_only(F.col("cnpj_empresa"))
    cur = stored(
        current_contracts(loans).withColumns({"_code": F.trim("codigo_modalidade"), "_company": company}), "risk-contracts"
    )
    prod = products.select(F.col("codigo_modalidade").alias("_code"), "familia", "prazo_max_meses")
    rows = cur.join(prod, "_code", "left")
    signed = parse_iso_date(F.col("data_contratacao"))
    due = parse_iso_date(F.col("data_vencimento"))
    term = F.months_between(due, signed)
    # Stored, so that the join can split the rows of a very large company.
    per_company = stored(
        cur.groupBy("_company").agg(F.count(F.lit(1)).cast("double").alias("company_contracts")), "risk-companies"
    )
    rows = rows.join(per_company, "_company", "left")
    return rows.select(
        "numero_contrato",
        F.col(LABEL).cast("double").alias("label"),
        F.col("valor_operacao").cast("double").alias("valor_operacao_d"),
        F.col("valor_bonus_relacionamento").cast("double").alias("valor_bonus_d"),
        (F.col("valor_bonus_relacionamento") / F.col("valor_operacao")).cast("double").alias("bonus_ratio"),
        F.coalesce(F.col("quantidade_parcelas_pagas").cast("double"), F.lit(-1.0)).alias("parcelas"),
        F.col("quantidade_parcelas_pagas").isNull().cast("double").alias("parcelas_missing"),
        F.coalesce(term, F.lit(-1.0)).alias("term_months"),
        term.isNull().cast("double").alias("term_missing"),
        F.coalesce(F.col("prazo_max_meses").cast("double"), F.lit(-1.0)).alias("prazo_max_meses_d"),
        F.coalesce((term > F.col("prazo_max_meses")).cast("double"), F.lit(-1.0)).alias("term_over_max"),
        F.coalesce(F.year(signed).cast("double"), F.lit(-1.0)).alias("signing_year"),
        F.coalesce(F.month(signed).cast("double"), F.lit(-1.0)).alias("signing_month"),
        valid_cnpj(F.col("cnpj_empresa")).cast("double").alias("cnpj_valid"),
        F.col("prazo_max_meses").isNotNull().cast("double").alias("product_known"),
        F.col("digito_conta_cliente").isNull().cast("double").alias("digit_missing"),
        F.coalesce("company_contracts", F.lit(0.0)).alias("company_contracts"),
        F.coalesce(F.col("familia"), F.lit("?")).alias("familia_c"),
        F.coalesce(F.col("_code"), F.lit("?")).alias("codigo_c"),
    ).fillna(0.0, subset=["bonus_ratio", "valor_operacao_d", "valor_bonus_d"])


def pipeline(seed: int = 7) -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=c + "_i", handleInvalid="keep") for c in CATEGORICAL]
    enc = OneHotEncoder(inputCols=[c + "_i" for c in CATEGORICAL], outputCols=[c + "_v" for c in CATEGORICAL])
    vec = VectorAssembler(inputCols=NUMERIC + [c + "_v" for c in CATEGORICAL], outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=20, maxDepth=3, stepSize=0.1, seed=seed)
    return Pipeline(stages=[*idx, enc, vec, gbt])


def split_by_number(feats: DataFrame, holdout_mod: int = 5) -> tuple[DataFrame, DataFrame]:
    held = (F.col("numero_contrato") % holdout_mod) == 0
    return feats.where(~held), feats.where(held)


def dealt_evenly(rows: DataFrame, per_task: int = CONTRACTS_PER_TASK) -> DataFrame:
    """Spread training rows over tasks if one task could get more than ``per_task``.

    Stored features are small, and Spark would read very many of them in one
    task, which keeps them unpacked while it trains.  The fixed order in each
    task makes training repeatable.
    """
    count = rows.count()
    if count <= per_task:
        return rows
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(count / per_task))
    return rows.repartition(tasks, "numero_contrato").sortWithinPartitions("numero_contrato")


def default_risk_model(loans: DataFrame, products: DataFrame, model_path: str, seed: int = 7) -> DataFrame:
    """Train on contracts not divisible by 5, save the model to
    ``model_path`` and return ``p_default`` for the held-out contracts."""
    feats = stored(features(loans, products), "risk-features")
    train, held = split_by_number(feats)
    model = pipeline(seed).fit(dealt_evenly(train.where(F.col("label").isNotNull())))
    model.write().overwrite().save(model_path)
    scored = PipelineModel.load(model_path).transform(held)
    return scored.select("numero_contrato", vector_to_array("probability")[1].alias("p_default"))


def held_out_auc(loans: DataFrame, products: DataFrame, scores: DataFrame) -> float:
    """Area under the ROC curve of ``scores`` on the held-out labels."""
    labels = current_contracts(loans).select("numero_contrato", F.col(LABEL).cast("double").alias("label"))
    joined = scores.join(labels, "numero_contrato").where(F.col("label").isNotNull())
    ev = BinaryClassificationEvaluator(rawPredictionCol="p_default", labelCol="label", metricName="areaUnderROC")
    return float(ev.evaluate(joined))
