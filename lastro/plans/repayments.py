"""How loans are repaid: vintages by quarter of signing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastro.functions.dates import parse_iso_date
from lastro.plans.catalog import current_contracts
from lastro.plans.contracts import latest_payment_lines

MONEY = "decimal(38,2)"


def _month_number(day: F.Column) -> F.Column:
    return F.year(day) * 12 + F.month(day)


def repayment_vintages(loans: DataFrame, listing: DataFrame) -> DataFrame:
    """Share of the lent amount paid back, by quarter of signing and months since.

    Every cohort has a row for each age from 0 to that of its latest payment.
    Payments made before the month of signing, or of contracts without a
    readable signing date, count at age 0.

    Payments are added up per contract and month before they meet their
    contract, and cohorts have few ages, so the steps that work through a cohort
    in order stay small.
    """
    signed = parse_iso_date(F.col("data_contratacao"))
    contracts = current_contracts(loans).select(
        "numero_contrato", "valor_operacao", F.trunc(signed, "quarter").alias("cohort"), _month_number(signed).alias("signed")
    )
    lines = latest_payment_lines(listing).where(F.col("valor").isNotNull() & F.col("data_pagamento").isNotNull())
    monthly = lines.groupBy("numero_contrato", _month_number(F.col("data_pagamento")).alias("month")).agg(F.sum("valor").alias("paid"))
    months = F.collect_list(F.struct("month", "paid")).alias("months")
    joined = contracts.join(monthly.groupBy("numero_contrato").agg(months), "numero_contrato", "left")
    # one entry for the contract itself, at age 0, and one for each month with payments
    nothing = F.lit(0).cast(MONEY)
    own = F.array(F.struct(F.lit(0).alias("age"), F.lit(1).alias("n"), F.col("valor_operacao").cast(MONEY).alias("lent"), nothing.alias("paid")))
    paid = F.transform(
        F.coalesce("months", F.array().cast("array<struct<month:int,paid:decimal(28,2)>>")),
        lambda m: F.struct(
            F.coalesce(F.greatest(m["month"] - F.col("signed"), F.lit(0)), F.lit(0)).alias("age"),
            F.lit(0).alias("n"),
            nothing.alias("lent"),
            m["paid"].cast(MONEY).alias("paid"),
        ),
    )
    entries = joined.select("cohort", F.inline(F.concat(own, paid)))
    by_age = entries.groupBy("cohort", "age").agg(
        F.sum("n").alias("n"), F.sum("lent").cast(MONEY).alias("lent"), F.sum("paid").cast(MONEY).alias("paid")
    )
    cohort = Window.partitionBy("cohort")
    rows = by_age.select(
        "cohort",
        "age",
        "paid",
        F.sum("n").over(cohort).alias("n_contracts"),
        F.sum("lent").over(cohort).cast(MONEY).alias("total_operacao"),
        F.sum("paid").over(cohort.orderBy("age")).cast(MONEY).alias("paid_to_date"),
        F.coalesce(F.lead("age").over(cohort.orderBy("age")) - 1, F.col("age")).alias("until"),
    )
    # ages without payments repeat what was paid to date
    dense = rows.select("*", F.explode(F.sequence("age", "until")).alias("each"))
    share = F.col("paid_to_date").cast("double") / F.col("total_operacao").cast("double")
    return dense.select(
        "cohort",
        F.col("each").cast("int").alias("age"),
        "n_contracts",
        "total_operacao",
        F.when(F.col("each") == F.col("age"), F.col("paid")).otherwise(nothing).alias("paid"),
        "paid_to_date",
        F.when(F.col("total_operacao") != 0, share).alias("share_repaid"),
    )
