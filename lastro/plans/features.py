"""What the bank knew about a contract before it was signed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastro.functions.amounts import slip_amount
from lastro.functions.dates import parse_iso_date
from lastro.functions.text import branch_number, digits_only
from lastro.operators.stored import stored
from lastro.plans.slips import SLIP_AMOUNT_SQL, dedupe_slips

MONEY = "decimal(38,2)"


def totals_on(points: DataFrame, changes: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """``points`` with the totals of all ``changes`` of their key up to and including their ``day``.

    Both frames have the columns ``keys`` and ``day``.  Changes are added up per
    key and day first, so the ordered pass over a key has one row per day at
    most, however many rows a hot key has.
    """
    asked = points.select(*keys, "day", *[F.lit(None).cast(changes.schema[m].dataType).alias(m) for m in measures])
    daily = changes.select(*keys, "day", *measures).unionByName(asked).groupBy(*keys, "day").agg(*[F.sum(m).alias(m) for m in measures])
    to_date = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = daily.select(*keys, "day", *[F.coalesce(F.sum(m).over(to_date), F.lit(0)).alias(m) for m in measures])
    return points.join(totals, [*keys, "day"], "left")


def _year_later(day: F.Column) -> F.Column:
    """The first date whose same date a year before is not before ``day``
    (1 March for 29 February)."""
    later = F.add_months(day, 12)
    return F.when(F.add_months(later, -12) < day, F.date_add(later, 1)).otherwise(later)


def _daily_loads(loans: DataFrame) -> DataFrame:
    """The last load of each contract and day, with the day of the next one.

    Signing days have no time, so only a day's last load is ever the newest
    before one.  ``own`` is the contract's load known on the signing day that
    its newest load states.
    """
    load = F.struct(
        digits_only(F.col("cnpj_empresa")).alias("company"),
        parse_iso_date(F.col("data_contratacao")).alias("signed"),
        F.col("valor_operacao").alias("amount"),
        F.col("inadimplente_12m").alias("label"),
        branch_number(F.col("agencia_cliente")).alias("branch"),
        F.col("conta_cliente").alias("account"),
    )
    daily = loans.groupBy("numero_contrato", F.to_date("carga_em").alias("loaded")).agg(F.max_by(load, F.col("carga_em")).alias("load"))
    contract = Window.partitionBy("numero_contrato")
    newest = daily.select(
        "*",
        F.lead("loaded").over(contract.orderBy("loaded")).alias("replaced"),
        F.max_by("load.signed", "loaded").over(contract).alias("day"),
    )
    known = F.when(F.col("loaded") < F.col("day"), F.struct("loaded", "load"))
    return newest.select("numero_contrato", "loaded", "replaced", "day", "load.*", F.max(known).over(contract)["load"].alias("own"))


def _known_contracts(loads: DataFrame) -> DataFrame:
    """Changes to what is known of each company: a load counts from the day
    after it until the day after the next load of its contract."""
    start, end = F.date_add("loaded", 1), F.date_add("replaced", 1)
    default_start = F.when(F.col("label") == 1, F.greatest(start, _year_later(F.col("signed"))))

    def change(day: F.Column, known: int, defaults: int) -> F.Column:
        return F.struct(
            day.alias("day"),
            F.lit(known).alias("n_known"),
            (F.col("amount") * known).cast(MONEY).alias("total_known"),
            F.lit(defaults).alias("n_defaults"),
        )

    changes = F.array(
        change(start, 1, 0),
        change(end, -1, 0),
        F.when(F.col("signed").isNotNull() & (end.isNull() | (default_start < end)), change(default_start, 0, 1)),
        F.when(F.col("signed").isNotNull() & (default_start < end), change(end, 0, -1)),
    )
    return loads.select("company", F.inline(F.filter(changes, lambda c: c["day"].isNotNull())))


def _recent_slips(slips: DataFrame, days: int) -> DataFrame:
    """Changes to the slips registered on each account in the last ``days`` days."""
    s = dedupe_slips(slips).select(
        branch_number(F.col("agencia")).alias("branch"), F.col("conta").alias("account"), F.to_date("registrado_em").alias("registered"), slip_amount(F.col("valor")).alias("amount")
    )
    daily = s.groupBy("branch", "account", "registered").agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("total"))

    def change(after: int, sign: int) -> F.Column:
        return F.struct(
            F.date_add("registered", after).alias("day"), (F.col("n") * sign).alias("n_slips"), (F.col("total") * sign).cast(MONEY).alias("total_slips")
        )

    return daily.select("branch", "account", F.inline(F.array(change(1, 1), change(days + 1, -1))))


def contract_features_at_signing(loans: DataFrame, slips: DataFrame, slip_days: int = 90) -> DataFrame:
    """Describe each contract by what was known before its signing day.

    Other contracts of the company count as their newest load before that day
    states them, and defaults only once a year has passed since their signing,
    when they can be known.  Slips are those registered on the account in the
    ``slip_days`` days before.  Nothing dated on the signing day or later has an
    influence, so a model trained on these rows does not see the future.
    """
    loads = stored(_daily_loads(loans), "contract-loads")
    own_counts = F.coalesce((F.col("own.company") == F.col("company")), F.lit(False))
    own_default = own_counts & (F.col("own.label") == 1) & (_year_later(F.col("own.signed")) <= F.col("day"))
    contracts = loads.where(F.col("replaced").isNull() & F.col("day").isNotNull()).select(
        "numero_contrato", "day", "company", "branch", "account", "label",
        own_counts.cast("int").alias("own_known"),
        F.when(own_counts, F.col("own.amount")).otherwise(0).alias("own_total"),
        F.coalesce(own_default, F.lit(False)).cast("int").alias("own_defaults"),
    )
    known = totals_on(contracts, _known_contracts(loads), ["company"], ["n_known", "total_known", "n_defaults"])
    both = totals_on(known, _recent_slips(slips, slip_days), ["branch", "account"], ["n_slips", "total_slips"])
    return both.select(
        "numero_contrato",
        "day",
        (F.col("n_known") - F.col("own_known")).cast("bigint").alias("n_known"),
        (F.col("total_known") - F.col("own_total")).cast(MONEY).alias("total_known"),
        (F.col("n_defaults") - F.col("own_defaults")).cast("bigint").alias("n_defaults"),
        F.col("n_slips").cast("bigint").alias("n_slips"),
        F.col("total_slips").cast(MONEY).alias("total_slips"),
        "label",
    )


# Plain-SQL statement (DuckDB dialect) that looks every contract up in all loads and slips.
CONTRACT_FEATURES_AT_SIGNING_SQL = rf"""
WITH loads AS (
  SELECT DISTINCT numero_contrato, carga_em, regexp_replace(cnpj_empresa, '[^0-9]', '', 'g') AS company, valor_operacao, inadimplente_12m,
         CASE WHEN regexp_full_match(data_contratacao, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(data_contratacao AS DATE) END AS day,
         coalesce(CAST(TRY_CAST(agencia_cliente AS INT) AS VARCHAR), agencia_cliente) AS branch, conta_cliente AS account
  FROM loan_contracts),
contracts AS (SELECT * FROM loads QUALIFY row_number() OVER (PARTITION BY numero_contrato ORDER BY carga_em DESC) = 1),
before AS (
  SELECT c.numero_contrato AS contract, c.company AS own_company, c.day AS signing, l.*
  FROM contracts c JOIN loads l ON l.carga_em < c.day AND l.numero_contrato <> c.numero_contrato
  QUALIFY row_number() OVER (PARTITION BY c.numero_contrato, l.numero_contrato ORDER BY l.carga_em DESC) = 1),
known AS (
  SELECT contract, count(*) AS n, sum(valor_operacao) AS total, count(*) FILTER (WHERE inadimplente_12m = 1 AND day <= signing - INTERVAL 1 YEAR) AS defaults
  FROM before WHERE company = own_company GROUP BY contract),
slips AS (
  SELECT DISTINCT ON (id_boleto) id_boleto, coalesce(CAST(TRY_CAST(agencia AS INT) AS VARCHAR), agencia) AS branch, conta AS account, registrado_em, {SLIP_AMOUNT_SQL} AS amount
  FROM payment_slips),
recent AS (
  SELECT c.numero_contrato AS contract, count(*) AS n, sum(amount) AS total
  FROM contracts c JOIN slips s ON s.branch = c.branch AND s.account = c.account AND s.registrado_em < c.day AND s.registrado_em >= c.day - INTERVAL 90 DAY
  GROUP BY 1)
SELECT numero_contrato, day, coalesce(k.n, 0) AS n_known, CAST(coalesce(k.total, 0) AS DECIMAL(38,2)) AS total_known, coalesce(defaults, 0) AS n_defaults,
       coalesce(r.n, 0) AS n_slips, CAST(coalesce(r.total, 0) AS DECIMAL(38,2)) AS total_slips, inadimplente_12m AS label
FROM contracts c LEFT JOIN known k ON k.contract = c.numero_contrato LEFT JOIN recent r ON r.contract = c.numero_contrato
WHERE day IS NOT NULL
"""
