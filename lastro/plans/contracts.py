"""Contract documents: file selection, parsing, outcome labels and scores.

Input is a *landing listing*: one row per landed file with ``doc_path``,
``modified_at``, ``size_bytes`` and the whole text in ``body`` (see
``lastro.sources.landing`` to build one from a folder).  Every job here is a
narrow, per-file projection over that listing, so it scales with the number
of files and needs no shuffle; jobs that pick one file per contract add a
single aggregation keyed on the contract number.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro.functions import documents as D
from lastro.functions.amounts import dot_decimal_cents
from lastro.functions.dates import date_text, parse_year_day_month
from lastro.functions.text import dict_text, none_text, plain_double_text
from lastro.operators.columns import with_computed_once
from lastro.operators.stored import stored

LANDING_PREFIX = "landing/contratos/"
NAME_MARK = ".json"

SCORE_COLUMNS = [
    "doc_path",
    "cnpj",
    "data_contratacao",
    "data_pagamento",
    "valor_operacao",
    "data_vencimento",
    "quantidade_parcelas_pagas",
    "pontuacao",
    "data_pgto_ultima_parcela",
    "adimplente",
    "valor_pago",
    "df1",
]

# Message fields in the order consumers expect; data_pagamento is left out.
MESSAGE_FIELDS = [
    "cnpj",
    "valor_operacao",
    "data_contratacao",
    "data_vencimento",
    "quantidade_parcelas_pagas",
    "pontuacao",
    "adimplente",
    "data_pgto_ultima_parcela",
    "valor_pago",
    "df1",
]

# Fixed values every score record carries.
SCORE_POINTS = "1.5"
GOOD_STANDING = "True"


def as_of_column(as_of: _dt.date | str | None) -> Column:
    """The run date: a given date, or today in the session time zone."""
    if as_of is None:
        return F.current_date()
    return F.lit(str(as_of)).cast("date")


# ---------------------------------------------------------------- selection


def selected_files(listing: DataFrame, prefix: str = LANDING_PREFIX, name_mark: str = NAME_MARK) -> DataFrame:
    """Files directly under ``prefix`` whose name contains ``name_mark``
    (case-sensitive).  Backup copies (``.json.bak``), ``.jsonl`` and names
    starting with ``_`` are included; sub-folders are not.  The prefix test
    is pushed into the Parquet scan."""
    rest = F.substring(F.col("doc_path"), len(prefix) + 1, 1 << 30)
    return listing.where(
        F.col("doc_path").startswith(prefix) & ~rest.contains("/") & rest.contains(name_mark)
    )


def contract_file_manifest(listing: DataFrame, prefix: str = LANDING_PREFIX) -> DataFrame:
    """The files the scoring jobs will read, before any parsing."""
    return selected_files(listing, prefix).select(
        "doc_path",
        F.substring_index("doc_path", "/", -1).alias("file_name"),
        "size_bytes",
        "modified_at",
    )


# ------------------------------------------------------------------ parsing


def parsed(listing: DataFrame, prefix: str = LANDING_PREFIX) -> DataFrame:
    """Selected files with the parsed document in ``doc`` and ``malformed``."""
    files = selected_files(listing, prefix).select("doc_path", "modified_at", "size_bytes", "body")
    with_doc = with_computed_once(files, D.parse_document(F.col("body")), "doc")
    return with_doc.select(
        "doc_path",
        "modified_at",
        "size_bytes",
        "body",
        F.col("doc").isNull().alias("malformed"),
        "doc",
    )


def _doc_field(name: str) -> Column:
    return F.when(~F.col("malformed"), F.col("doc")[name])


def _text_documents(listing: DataFrame, prefix: str = LANDING_PREFIX, *more: Column) -> DataFrame:
    return parsed(listing, prefix).select(
        "doc_path",
        "modified_at",
        "malformed",
        _doc_field("numero_contrato").alias("numero_contrato"),
        *[_doc_field(c).alias(c) for c in D.TEXT_FIELDS],
        *more,
    )


def _typed_documents(listing: DataFrame, prefix: str = LANDING_PREFIX) -> DataFrame:
    docs = _text_documents(listing, prefix, _doc_field("pagamentos").alias("_raw_payments"))
    typed = with_computed_once(docs, D.typed_payments(F.col("_raw_payments")), "pagamentos")
    return typed.drop("_raw_payments")


def read_contract_documents(listing: DataFrame, prefix: str = LANDING_PREFIX) -> DataFrame:
    """One typed nested row per selected file; ``malformed`` marks bodies
    that are not one JSON object (then every other field is NULL)."""
    return _typed_documents(listing, prefix).drop("modified_at")


def label_contracts(contracts: DataFrame, as_of=None) -> DataFrame:
    """Apply the scoring rules to a frame of contracts.

    ``contracts`` has ``malformed``, the text fields and typed
    ``pagamentos`` (see ``documents.typed_payments``), plus any key
    columns.  Adds ``outcome``, the ordered double total of the kept
    payments (``total``) and the last kept date text (``last_text``).
    The payments are scanned once per contract, and the scan is computed
    once (see ``with_computed_once``) so the optimizer cannot copy the
    array work into every later use.  Nothing shuffles.
    """
    c = with_computed_once(contracts, D.scan_payments(F.col("pagamentos")), "_scan")
    last = parse_year_day_month(date_text(F.col("_scan.last_text")))
    out = (
        F.when(F.col("malformed") | F.col("pagamentos").isNull(), F.lit("malformed"))
        .when(F.col("_scan.failure").isNotNull(), F.col("_scan.failure"))
        .when(F.col("_scan.n_kept") == 0, F.lit("no_payments"))
        .when(last.isNull(), F.lit("bad_date"))
        .when(last == as_of_column(as_of), F.lit("date_excluded"))
        .otherwise(F.lit("scored"))
    )
    return c.select(
        "*",
        out.alias("outcome"),
        F.col("_scan.total").alias("total"),
        F.col("_scan.last_text").alias("last_text"),
    ).drop("_scan")


def labelled(listing: DataFrame, as_of=None, prefix: str = LANDING_PREFIX) -> DataFrame:
    """Every selected file with its outcome and the values scoring needs."""
    return label_contracts(_typed_documents(listing, prefix), as_of)


def label_contract_outcomes(listing: DataFrame, as_of=None, prefix: str = LANDING_PREFIX) -> DataFrame:
    """One outcome per selected file, so rejected files can be inspected
    instead of aborting the run."""
    return labelled(listing, as_of, prefix).select("doc_path", "numero_contrato", "outcome")


def score_records(labels: DataFrame, keys: tuple[str, ...] = ("doc_path",)) -> DataFrame:
    """Score columns for labelled rows (no filtering)."""
    return labels.select(
        *keys,
        none_text(F.col("cnpj_empresa")).alias("cnpj"),
        none_text(F.col("data_contratacao")).alias("data_contratacao"),
        F.lit(None).cast("string").alias("data_pagamento"),
        none_text(F.col("valor_operacao")).alias("valor_operacao"),
        none_text(F.col("data_vencimento")).alias("data_vencimento"),
        none_text(F.col("quantidade_parcelas_pagas")).alias("quantidade_parcelas_pagas"),
        F.lit(SCORE_POINTS).alias("pontuacao"),
        F.col("last_text").alias("data_pgto_ultima_parcela"),
        F.lit(GOOD_STANDING).alias("adimplente"),
        plain_double_text(F.col("total")).alias("valor_pago"),
        F.lit("").alias("df1"),
    )


def score_contracts(listing: DataFrame, as_of=None, keep: str = "other_day", prefix: str = LANDING_PREFIX) -> DataFrame:
    """Flagship: one score record per selected file whose kept instalments
    were all paid as agreed and whose last payment is not on ``as_of``.

    ``keep="same_day"`` instead keeps files whose last payment *is* on the
    run date.  A contract stored in two files gives two rows.
    """
    wanted = {"other_day": "scored", "same_day": "date_excluded"}[keep]
    labels = labelled(listing, as_of, prefix)
    return score_records(labels.where(F.col("outcome") == wanted))


# ------------------------------------------------------------ per payment


def _payment_lines(docs: DataFrame) -> DataFrame:
    lines = docs.select(
        "doc_path",
        "numero_contrato",
        "cnpj_empresa",
        F.posexplode("pagamentos").alias("pos", "p"),
    )
    return lines.select(
        "doc_path",
        (F.col("pos") + 1).cast("int").alias("position"),
        "numero_contrato",
        "cnpj_empresa",
        F.col("p.codigo_pagamento").alias("codigo_pagamento"),
        dot_decimal_cents(F.col("p.valor_pagamento")).alias("valor"),
        F.col("p.data_pagamento").alias("data_pagamento_texto"),
        parse_year_day_month(date_text(F.col("p.data_pagamento"))).alias("data_pagamento"),
        F.col("p.flag_false").alias("flag_false"),
    )


def contract_payment_lines(listing: DataFrame, prefix: str = LANDING_PREFIX) -> DataFrame:
    """One row per payment of every readable file, early settlements
    included, with typed amount and date."""
    docs = read_contract_documents(listing, prefix).where(~F.col("malformed") & F.col("pagamentos").isNotNull())
    return _payment_lines(docs)


def latest_documents(listing: DataFrame, fields: list[str], prefix: str = LANDING_PREFIX) -> DataFrame:
    """The newest readable file per contract number (greatest modified_at,
    then greatest doc_path) with the parsed ``fields`` and the number of
    candidate files.

    Each document is parsed once.  ``max_by`` aggregates partially on the
    map side, so a task ships at most one candidate per contract into the
    shuffle, however many copies and redeliveries it read.
    """
    docs = _typed_documents(listing, prefix) if "pagamentos" in fields else _text_documents(listing, prefix)
    docs = docs.where(~F.col("malformed") & F.col("numero_contrato").isNotNull())
    payload = F.struct("doc_path", "modified_at", *fields)
    best = docs.groupBy("numero_contrato").agg(
        F.max_by(payload, F.struct("modified_at", "doc_path")).alias("best"),
        F.count(F.lit(1)).alias("n_files"),
    )
    return best.select("numero_contrato", "best.*", "n_files")


def latest_contract_documents(listing: DataFrame, prefix: str = LANDING_PREFIX) -> DataFrame:
    """Pick the newest parseable file per contract number so that copies
    and redeliveries count once."""
    return latest_documents(listing, [], prefix).select("numero_contrato", "doc_path", "modified_at", "n_files")


def latest_payment_lines(listing: DataFrame, prefix: str = LANDING_PREFIX) -> DataFrame:
    """``contract_payment_lines`` of each contract's newest file."""
    latest = latest_documents(listing, ["cnpj_empresa", "pagamentos"], prefix)
    return _payment_lines(latest.where(F.col("pagamentos").isNotNull()))


# --------------------------------------------------------------- summaries


def company_score_summary(listing: DataFrame, as_of=None) -> DataFrame:
    """Scores per company text: files scored and total amount paid."""
    return (
        score_contracts(listing, as_of)
        .groupBy("cnpj")
        .agg(F.count(F.lit(1)).alias("n_scored"), F.sum(F.col("valor_pago").cast("double")).alias("total_pago"))
    )


def early_settlement_summary(listing: DataFrame) -> DataFrame:
    """Per company with early settlements in its newest files: contracts
    settled early, number of settlements and their total."""
    early = latest_payment_lines(listing).where(F.col("codigo_pagamento") == D.EARLY_SETTLEMENT)
    return early.groupBy("cnpj_empresa").agg(
        F.countDistinct("numero_contrato").alias("n_contracts"),
        F.count(F.lit(1)).alias("n_settlements"),
        F.coalesce(F.sum("valor"), F.lit(0).cast("decimal(38,2)")).cast("decimal(38,2)").alias("total"),
    )


def payment_punctuality(listing: DataFrame) -> DataFrame:
    """Per contract (newest file): kept instalments and how many were not
    paid as agreed."""
    kept = latest_payment_lines(listing).where(~F.col("codigo_pagamento").eqNullSafe(D.EARLY_SETTLEMENT))
    agg = kept.groupBy("numero_contrato").agg(
        F.count(F.lit(1)).alias("n_kept"),
        F.sum(F.when(F.col("flag_false").eqNullSafe(True), 0).otherwise(1)).cast("bigint").alias("n_not_agreed"),
    )
    return agg.withColumn("share_not_agreed", F.col("n_not_agreed") / F.col("n_kept"))


def monthly_payment_volume(listing: DataFrame) -> DataFrame:
    """Payments received per calendar month (newest file of each contract)."""
    lines = latest_payment_lines(listing).where(F.col("data_pagamento").isNotNull())
    return lines.groupBy(F.trunc("data_pagamento", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.count_if(F.col("codigo_pagamento") == D.EARLY_SETTLEMENT).alias("n_early"),
        F.coalesce(F.sum("valor"), F.lit(0).cast("decimal(38,2)")).cast("decimal(38,2)").alias("total"),
    )


def duplicate_contract_documents(listing: DataFrame, prefix: str = LANDING_PREFIX) -> DataFrame:
    """Selected files whose bodies are byte-for-byte identical.

    Files are grouped on the SHA-256 digest of the body (treated as the
    body's identity), so the shuffle moves 32-byte keys and paths instead of
    whole documents.  Digests are stored, so each body is read once, and so
    are the group statistics joined back to them: adaptive execution can then
    split the files of a very large group.
    """
    digests = selected_files(listing, prefix).select("doc_path", F.sha2(F.col("body"), 256).alias("digest"))
    files = stored(digests, "document-digests")
    groups = stored(
        files.groupBy("digest")
        .agg(F.min("doc_path").alias("group_path"), F.count(F.lit(1)).alias("group_size"))
        .where(F.col("group_size") >= 2),
        "document-groups",
    )
    return files.join(groups, "digest").select("doc_path", "group_path", "group_size")


# ------------------------------------------------------------ messages


def message_fields(scores: DataFrame) -> list[tuple[str, Column]]:
    return [(name, F.col(name)) for name in MESSAGE_FIELDS]


def _json_message() -> Column:
    return F.to_json(F.struct(*[F.col(c) for c in MESSAGE_FIELDS]), {"ignoreNullFields": "false"})


def score_messages(scores: DataFrame, topic: str, style: str = "dict") -> DataFrame:
    """One keyless message per score record: ``topic`` and ``value``.

    ``style="dict"`` renders Python dictionary text, the format existing
    consumers read; ``style="json"`` renders a compact JSON object with the
    same ten text fields in the same order.
    """
    if style == "dict":
        value = dict_text(message_fields(scores))
    elif style == "json":
        value = _json_message()
    else:
        raise ValueError(f"unknown message style {style!r}")
    return scores.select(F.lit(topic).alias("topic"), value.alias("value"))


def file_messages(labels: DataFrame) -> DataFrame:
    """The JSON message of every labelled file, NULL for files that are not scored."""
    rows = score_records(labels, ("numero_contrato", "modified_at", "doc_path", "outcome"))
    return rows.select("numero_contrato", "modified_at", "doc_path", F.when(F.col("outcome") == "scored", _json_message()).alias("value"))


def delimited_lines(scores: DataFrame, sep: str = ",") -> DataFrame:
    """Each score record as one line of the ten message fields joined with
    ``sep`` and no quoting; a NULL field is empty so positions never shift."""
    fields = [F.coalesce(F.col(c), F.lit("")) for c in MESSAGE_FIELDS]
    return scores.select("doc_path", F.concat_ws(sep, *fields).alias("line"))


# ------------------------------------------------------- SQL statements
# Plain-SQL statement of the file selection (DuckDB dialect).

CONTRACT_FILE_MANIFEST_SQL = """
SELECT doc_path, regexp_extract(doc_path, '[^/]*$') AS file_name, size_bytes, modified_at
FROM contract_documents
WHERE starts_with(doc_path, 'landing/contratos/')
  AND strpos(substr(doc_path, 19), '/') = 0 AND strpos(substr(doc_path, 19), '.json') > 0
"""
