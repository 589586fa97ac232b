"""The loan catalog: current contract versions, lookups, checks, reports.

``loan_contracts`` holds one row per *load* of a contract: corrections are
loaded again later under the same number, and some rows repeat exactly.
Most reports therefore work over :func:`current_contracts`, which keeps the
newest load of every contract with one partially aggregated shuffle keyed
on the contract number (never skewed: numbers are unique per contract).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.functions.dates import parse_iso_date
from lastro.functions.ids import valid_cnpj
from lastro.functions.text import branch_number, digits_only
from lastro.operators.stored import stored
from lastro.sinks.files import replace_parquet

CONTRACT_COLUMNS = [
    "numero_contrato",
    "cnpj_empresa",
    "data_contratacao",
    "data_vencimento",
    "valor_operacao",
    "valor_bonus_relacionamento",
    "quantidade_parcelas_pagas",
    "codigo_modalidade",
    "nome_modalidade",
    "agencia_cliente",
    "conta_cliente",
    "digito_conta_cliente",
    "carga_em",
    "inadimplente_12m",
]


def newest_per_key(df: DataFrame, key: str, order: str, columns: list[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``.

    ``max_by`` is aggregated partially before the shuffle, so each task
    sends at most one row per key it has seen.
    """
    payload = F.struct(*[F.col(c) for c in columns])
    best = df.groupBy(key).agg(F.max_by(payload, F.col(order)).alias("row"))
    return best.select("row.*")


def current_contracts(loans: DataFrame) -> DataFrame:
    """The newest load (greatest ``carga_em``) of every contract."""
    return newest_per_key(loans, "numero_contrato", "carga_em", CONTRACT_COLUMNS)


def _product_code() -> F.Column:
    return F.trim(F.col("codigo_modalidade"))


def lookup_product_names(loans: DataFrame, products: DataFrame) -> DataFrame:
    """Canonical product name, family and longest term for each current
    contract; unknown or missing codes keep the contract with NULLs."""
    cur = current_contracts(loans).select(
        "numero_contrato", "codigo_modalidade", "nome_modalidade", _product_code().alias("_code")
    )
    lookup = products.select(
        F.col("codigo_modalidade").alias("_code"),
        F.col("nome_modalidade").alias("nome_catalogo"),
        "familia",
        "prazo_max_meses",
    )
    return cur.join(lookup, "_code", "left").select(
        "numero_contrato", "codigo_modalidade", "nome_modalidade", "nome_catalogo", "familia", "prazo_max_meses"
    )


def bonus_totals_by_product(loans: DataFrame) -> DataFrame:
    """Contracts, loan amount and relationship bonus per trimmed product
    code over the current contracts."""
    return (
        current_contracts(loans)
        .groupBy(_product_code().alias("codigo_modalidade"))
        .agg(
            F.count(F.lit(1)).alias("n_contracts"),
            F.sum("valor_operacao").cast("decimal(38,2)").alias("total_operacao"),
            F.sum("valor_bonus_relacionamento").cast("decimal(38,2)").alias("total_bonus"),
        )
    )


def contracts_due_by_month(loans: DataFrame) -> DataFrame:
    """Current contracts and their amount by month of final due date."""
    due = F.trunc(parse_iso_date(F.col("data_vencimento")), "month")
    return (
        current_contracts(loans)
        .groupBy(due.alias("due_month"))
        .agg(F.count(F.lit(1)).alias("n_contracts"), F.sum("valor_operacao").cast("decimal(38,2)").alias("total_operacao"))
    )


def top_companies_by_exposure(loans: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` companies with the largest total loan amount.

    Totals are reduced per company first; only then is the (small) top-k
    taken with ``orderBy(...).limit(k)``, which Spark plans as a per-task
    top-k followed by a merge of ``k`` rows per task.
    """
    per_company = (
        current_contracts(loans)
        .groupBy(digits_only(F.col("cnpj_empresa")).alias("cnpj"))
        .agg(F.count(F.lit(1)).alias("n_contracts"), F.sum("valor_operacao").cast("decimal(38,2)").alias("total_operacao"))
    )
    top = per_company.orderBy(F.col("total_operacao").desc(), F.col("cnpj").asc()).limit(k)
    ranked = top.select(
        F.row_number().over(_rank_window()).cast("int").alias("rank"), "cnpj", "n_contracts", "total_operacao"
    )
    return ranked


def _rank_window():
    from pyspark.sql import Window

    return Window.orderBy(F.col("total_operacao").desc(), F.col("cnpj").asc())


def preview_contracts(loans: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` loads in a repeatable order (number, then load time)."""
    return loans.orderBy("numero_contrato", "carga_em").limit(n)


def approx_distinct_companies_by_product(loans: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct companies (digits of the tax id)
    per trimmed product code, over every catalog load."""
    return loans.groupBy(_product_code().alias("codigo_modalidade")).agg(
        F.approx_count_distinct(digits_only(F.col("cnpj_empresa")), rsd).cast("double").alias("n_companies_approx")
    )


# --------------------------------------------------------------- validation

RULES = [
    "bad_amount",
    "bad_cnpj",
    "bad_due_date",
    "bad_signing_date",
    "missing_count",
    "unknown_product",
]


def validation_reasons(loans: DataFrame, products: DataFrame) -> DataFrame:
    """Every load with the sorted list of rules it fails (possibly empty)."""
    codes = products.select(F.col("codigo_modalidade").alias("_code"), F.lit(True).alias("_known")).distinct()
    rows = loans.withColumn("_code", _product_code()).join(codes, "_code", "left")
    rows = rows.select(
        "*",
        parse_iso_date(F.col("data_contratacao")).alias("_signed"),
        parse_iso_date(F.col("data_vencimento")).alias("_due"),
    )
    signed, due = F.col("_signed"), F.col("_due")
    checks = {
        "bad_cnpj": ~valid_cnpj(F.col("cnpj_empresa")),
        "bad_signing_date": signed.isNull(),
        "bad_due_date": due.isNull() | F.coalesce(due < signed, F.lit(False)),
        "unknown_product": F.col("_known").isNull(),
        "missing_count": F.col("quantidade_parcelas_pagas").isNull(),
        "bad_amount": ~F.coalesce(F.col("valor_operacao") > 0, F.lit(False)),
    }
    reasons = F.array_compact(F.array(*[F.when(checks[r], F.lit(r)) for r in sorted(checks)]))
    return rows.select(*CONTRACT_COLUMNS, reasons.alias("reasons"))


def validate_loan_contracts(loans: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct loads failing at least one rule, with their reasons.

    Rows equal in (number, load time) are copies, so failing rows are
    de-duplicated on those two columns only, after the filter.
    """
    failing = validation_reasons(loans, products).where(F.size("reasons") > 0)
    return failing.dropDuplicates(["numero_contrato", "carga_em"]).select("numero_contrato", "carga_em", "reasons")


def quarantine_invalid_contracts(loans: DataFrame, products: DataFrame, target: str) -> DataFrame:
    """Write failing loads with their reasons to a quarantine folder
    (replacing its content) and return the folder read back."""
    return replace_parquet(validate_loan_contracts(loans, products), target)


# ----------------------------------------------------------- cross checks


def contracts_with_holders(loans: DataFrame, holders: DataFrame) -> DataFrame:
    """For every current contract: does its account have a holder, and is
    the borrowing company one of them?

    Accounts match on the raw ``conta`` and on the branch read as an
    integer.  Both answers are lookups against de-duplicated key sets
    (accounts; account and holder id), so each contract meets at most one
    row.  The reduced sides are stored before the joins: adaptive execution
    splits a hot account only where nothing is aggregated between a shuffle
    and its join.
    """
    cur = stored(
        current_contracts(loans).select(
            "numero_contrato",
            "agencia_cliente",
            "conta_cliente",
            branch_number(F.col("agencia_cliente")).alias("_ag"),
            digits_only(F.col("cnpj_empresa")).alias("_holder"),
        ),
        "contract-accounts",
    )
    h = holders.select(
        branch_number(F.col("agencia")).alias("_ag"),
        F.col("conta").alias("conta_cliente"),
        digits_only(F.col("cnpj")).alias("_holder"),
    )
    pairs = stored(h.distinct(), "account-holders")
    accounts = stored(pairs.select("_ag", "conta_cliente").distinct(), "accounts").withColumn("_found", F.lit(True))
    pairs = pairs.where(F.col("_holder").isNotNull()).withColumn("_is_holder", F.lit(True))
    out = cur.join(accounts, ["_ag", "conta_cliente"], "left").join(pairs, ["_ag", "conta_cliente", "_holder"], "left")
    return out.select(
        "numero_contrato",
        "agencia_cliente",
        "conta_cliente",
        F.coalesce(F.col("_found"), F.lit(False)).alias("holder_found"),
        F.coalesce(F.col("_is_holder"), F.lit(False)).alias("company_is_holder"),
    )


def document_catalog_reconciliation(latest_docs: DataFrame, loans: DataFrame) -> DataFrame:
    """Contracts present in the newest files, the catalog, or both, with
    company and amount agreement where both sides exist.

    ``latest_docs`` is one parsed file per contract (see
    ``contracts.latest_documents``).  A full outer join on the contract
    number: both sides hold one row per number, so nothing multiplies.
    """
    left = latest_docs.select(
        "numero_contrato",
        F.lit(True).alias("in_documents"),
        digits_only(F.col("cnpj_empresa")).alias("_doc_cnpj"),
        # more than cents can't equal a catalog amount, so such text reads as none
        F.regexp_extract(F.trim("valor_operacao"), r"^([+-]?(?:[0-9]+(?:\.[0-9]{0,2})?|\.[0-9]{1,2}))0*$", 1).try_cast("decimal(38,2)").alias("_doc_valor"),
    )
    right = current_contracts(loans).select(
        "numero_contrato",
        F.lit(True).alias("in_catalog"),
        digits_only(F.col("cnpj_empresa")).alias("_cat_cnpj"),
        F.col("valor_operacao").alias("_cat_valor"),
    )
    both = left.join(right, "numero_contrato", "full")
    on_both = F.col("in_documents").isNotNull() & F.col("in_catalog").isNotNull()
    return both.select(
        "numero_contrato",
        F.coalesce("in_documents", F.lit(False)).alias("in_documents"),
        F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
        F.when(on_both, F.coalesce(F.col("_doc_cnpj") == F.col("_cat_cnpj"), F.lit(False))).alias("cnpj_match"),
        F.when(on_both, F.coalesce(F.col("_doc_valor") == F.col("_cat_valor"), F.lit(False))).alias("valor_match"),
    )


def outcome_counts_by_branch(labels: DataFrame, loans: DataFrame) -> DataFrame:
    """File outcomes counted per branch of the catalog's current contract.

    Labels are counted per contract number before the join, so the many files
    without a number meet it as a few rows.
    """
    branch = current_contracts(loans).select("numero_contrato", "agencia_cliente")
    counted = labels.groupBy("numero_contrato", "outcome").agg(F.count(F.lit(1)).alias("n"))
    return (
        counted.join(branch, "numero_contrato", "left")
        .groupBy("agencia_cliente", "outcome")
        .agg(F.sum("n").alias("n_files"))
    )


# -------------------------------------------------------------- catalog SQL


def register_view(df: DataFrame, view: str) -> None:
    """Register ``df`` as a temporary view, replacing an older one."""
    df.createOrReplaceTempView(view)


def query_catalog(spark: SparkSession, table: str, view: str = "contracts", sql: str | None = None) -> DataFrame:
    """Run SQL over a named catalog table registered as a view.  The
    default SQL returns the whole table."""
    register_view(spark.table(table), view)
    return spark.sql(sql or f"SELECT * FROM {view}")


# ------------------------------------------------------- SQL statements
# Plain-SQL statements of what the catalog reports return (DuckDB dialect,
# tables registered under their own names); the tests compare each job
# with its statement.

CURRENT_CONTRACTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY numero_contrato ORDER BY carga_em DESC) AS rn
  FROM loan_contracts) WHERE rn = 1
"""

LOOKUP_PRODUCT_NAMES_SQL = f"""
WITH cur AS ({CURRENT_CONTRACTS_SQL})
SELECT c.numero_contrato, c.codigo_modalidade, c.nome_modalidade,
       p.nome_modalidade AS nome_catalogo, p.familia, p.prazo_max_meses
FROM cur c LEFT JOIN product_types p ON p.codigo_modalidade = trim(c.codigo_modalidade)
"""

BONUS_TOTALS_BY_PRODUCT_SQL = f"""
WITH cur AS ({CURRENT_CONTRACTS_SQL})
SELECT trim(codigo_modalidade) AS codigo_modalidade, count(*) AS n_contracts,
       CAST(sum(valor_operacao) AS DECIMAL(38,2)) AS total_operacao,
       CAST(sum(valor_bonus_relacionamento) AS DECIMAL(38,2)) AS total_bonus
FROM cur GROUP BY 1
"""

CONTRACTS_DUE_BY_MONTH_SQL = f"""
WITH cur AS ({CURRENT_CONTRACTS_SQL})
SELECT CAST(date_trunc('month', CASE WHEN regexp_full_match(data_vencimento, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN TRY_STRPTIME(data_vencimento, '%Y-%m-%d') END) AS DATE) AS due_month,
       count(*) AS n_contracts, CAST(sum(valor_operacao) AS DECIMAL(38,2)) AS total_operacao
FROM cur GROUP BY 1
"""

TOP_COMPANIES_BY_EXPOSURE_SQL = f"""
WITH cur AS ({CURRENT_CONTRACTS_SQL}),
c AS (SELECT regexp_replace(cnpj_empresa, '[^0-9]', '', 'g') AS cnpj, count(*) AS n_contracts,
             CAST(sum(valor_operacao) AS DECIMAL(38,2)) AS total_operacao FROM cur GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_operacao DESC, cnpj ASC) AS INTEGER) AS rank,
       cnpj, n_contracts, total_operacao
FROM c ORDER BY rank LIMIT 10
"""

PREVIEW_CONTRACTS_SQL = "SELECT * FROM loan_contracts ORDER BY numero_contrato, carga_em LIMIT 20"

QUERY_CATALOG_SQL = "SELECT * FROM loan_contracts"

CONTRACTS_WITH_HOLDERS_SQL = f"""
WITH cur AS ({CURRENT_CONTRACTS_SQL}),
h AS (SELECT agencia, conta, regexp_replace(cnpj, '[^0-9]', '', 'g') AS holder FROM account_holders)
SELECT c.numero_contrato, c.agencia_cliente, c.conta_cliente,
       count(h.conta) > 0 AS holder_found,
       coalesce(bool_or(h.holder = regexp_replace(c.cnpj_empresa, '[^0-9]', '', 'g')), false) AS company_is_holder
FROM cur c LEFT JOIN h ON h.conta = c.conta_cliente AND (
     CASE WHEN regexp_full_match(h.agencia, '[0-9]+') AND regexp_full_match(c.agencia_cliente, '[0-9]+')
          THEN CAST(h.agencia AS HUGEINT) = CAST(c.agencia_cliente AS HUGEINT)
          ELSE h.agencia = c.agencia_cliente END)
GROUP BY 1, 2, 3
"""
