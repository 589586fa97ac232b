"""Runnable jobs: each takes a Spark session and a data folder.

The folder holds one Parquet dataset per table (``<folder>/<table>.parquet``).
Jobs load the tables they need and return the result as a DataFrame; jobs
that write (quarantines, archives, exports) take a target folder, which
defaults to a fresh folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.plans import catalog, contracts, events, exposure, features, history, holders, names, orders, reconcile, repayments, slips, telemetry
from lastro.session import scratch_path
from lastro.sources.tables import load


def _docs(spark, folder):
    return load(spark, folder, "contract_documents")


def _loans(spark, folder):
    return load(spark, folder, "loan_contracts")


def _holders(spark, folder):
    return load(spark, folder, "account_holders")


def _slips(spark, folder):
    return load(spark, folder, "payment_slips")


def _telemetry(spark, folder):
    return load(spark, folder, "telemetry_messages")


def _products(spark, folder):
    return load(spark, folder, "product_types")


# ------------------------------------------------------- contract documents


def score_contracts(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return contracts.score_contracts(_docs(spark, folder), as_of)


def score_contracts_same_day(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return contracts.score_contracts(_docs(spark, folder), as_of, keep="same_day")


def label_contract_outcomes(spark: SparkSession, folder: str, as_of=None, quarantine: str | None = None) -> DataFrame:
    """Outcome of every selected file; files that are not scored are also
    written with their outcome to the ``quarantine`` folder."""
    # Labels are small (path, number, outcome): written once, so the
    # documents are parsed once, then the quarantine is cut from the copy.
    staged = scratch_path(spark, "contract-labels")
    contracts.label_contract_outcomes(_docs(spark, folder), as_of).write.parquet(staged)
    labels = spark.read.parquet(staged)
    target = quarantine or scratch_path(spark, "contract-quarantine")
    labels.where(F.col("outcome") != "scored").write.mode("overwrite").parquet(target)
    return labels


def read_contract_documents(spark: SparkSession, folder: str) -> DataFrame:
    return contracts.read_contract_documents(_docs(spark, folder))


def contract_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return contracts.contract_file_manifest(_docs(spark, folder))


def contract_payment_lines(spark: SparkSession, folder: str) -> DataFrame:
    return contracts.contract_payment_lines(_docs(spark, folder))


def latest_contract_documents(spark: SparkSession, folder: str) -> DataFrame:
    return contracts.latest_contract_documents(_docs(spark, folder))


def duplicate_contract_documents(spark: SparkSession, folder: str) -> DataFrame:
    return contracts.duplicate_contract_documents(_docs(spark, folder))


def company_score_summary(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return contracts.company_score_summary(_docs(spark, folder), as_of)


def store_company_scores(spark: SparkSession, folder: str, table: str = "company_scores", path: str | None = None, as_of=None) -> DataFrame:
    """Keep the scores per company as catalog table ``table``, with its files
    in ``path``, so that others can query it by name; returns the table."""
    from lastro.sinks.files import write_table

    return write_table(company_score_summary(spark, folder, as_of), table, path or scratch_path(spark, "company-scores"))


def early_settlement_summary(spark: SparkSession, folder: str) -> DataFrame:
    return contracts.early_settlement_summary(_docs(spark, folder))


def payment_punctuality(spark: SparkSession, folder: str) -> DataFrame:
    return contracts.payment_punctuality(_docs(spark, folder))


def monthly_payment_volume(spark: SparkSession, folder: str) -> DataFrame:
    return contracts.monthly_payment_volume(_docs(spark, folder))


def encode_scores_delimited(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return contracts.delimited_lines(score_contracts(spark, folder, as_of))


def approx_payment_quantiles_by_product(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of instalment amounts per product code
    (newest file per contract, early settlements and unreadable amounts
    left out, product from the catalog's current contract)."""
    lines = contracts.latest_payment_lines(_docs(spark, folder)).where(
        ~F.col("codigo_pagamento").eqNullSafe(contracts.D.EARLY_SETTLEMENT) & F.col("valor").isNotNull()
    )
    product = catalog.current_contracts(_loans(spark, folder)).select(
        "numero_contrato", F.trim(F.col("codigo_modalidade")).alias("codigo_modalidade")
    ).where(F.col("codigo_modalidade").isNotNull())
    v = F.col("valor").cast("double")
    return lines.join(product, "numero_contrato").groupBy("codigo_modalidade").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.percentile_approx(v, 0.5, accuracy).alias("p50"),
        F.percentile_approx(v, 0.9, accuracy).alias("p90"),
    )


def document_catalog_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.document_catalog_reconciliation(
        contracts.latest_documents(_docs(spark, folder), ["cnpj_empresa", "valor_operacao"]), _loans(spark, folder)
    )


def outcome_counts_by_branch(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    labels = contracts.label_contract_outcomes(_docs(spark, folder), as_of)
    return catalog.outcome_counts_by_branch(labels, _loans(spark, folder))


def scored_company_slips(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    companies = score_contracts(spark, folder, as_of).select("cnpj")
    return slips.scored_company_slips(companies, _holders(spark, folder), _slips(spark, folder))


def _publish(spark, folder, topic, as_of, style, sink_format, sink_options):
    from lastro.sinks.topics import publish_messages

    messages = contracts.score_messages(score_contracts(spark, folder, as_of), topic, style)
    options = dict(sink_options or {})
    if sink_format == "kafka":
        publish_messages(messages, "kafka", **options)
        return messages
    path = options.setdefault("path", scratch_path(spark, f"topic-{topic}"))
    publish_messages(messages, sink_format, mode="overwrite", **options)
    return spark.read.format(sink_format).load(path).select("topic", "value")


def publish_score_messages(spark: SparkSession, folder: str, topic: str = "scores", as_of=None,
                           sink_format: str = "parquet", sink_options: dict | None = None) -> DataFrame:
    """Publish one dictionary-text message per scored file to ``topic``.

    ``sink_format="kafka"`` with broker options sends to a Kafka topic;
    the default writes the topic as a Parquet folder (under the checkpoint
    root unless ``sink_options["path"]`` is given) and returns it read back.
    """
    return _publish(spark, folder, topic, as_of, "dict", sink_format, sink_options)


def publish_score_messages_json(spark: SparkSession, folder: str, topic: str = "scores", as_of=None,
                                sink_format: str = "parquet", sink_options: dict | None = None) -> DataFrame:
    """As :func:`publish_score_messages`, with compact JSON message values."""
    return _publish(spark, folder, topic, as_of, "json", sink_format, sink_options)


def bonus_records(spark: SparkSession, folder: str) -> DataFrame:
    """One nested relationship-bonus record per catalog contract row."""
    from lastro.plans.bonus import build_bonus_records

    return build_bonus_records(_loans(spark, folder))


def export_scores_by_year(spark: SparkSession, folder: str, target: str | None = None, as_of=None) -> DataFrame:
    """Score records written to ``target`` partitioned by signing year."""
    from lastro.sinks.files import replace_parquet

    scores = score_contracts(spark, folder, as_of)
    year = F.when(F.substring("data_contratacao", 1, 4).rlike("^[0-9]{4}$"), F.substring("data_contratacao", 1, 4).cast("int"))
    out = target or scratch_path(spark, "scores-by-year")
    return replace_parquet(scores.withColumn("ano", year), out, ["ano"])


# ------------------------------------------------------------------ catalog


def current_contracts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge every catalog load into a current-contracts table at
    ``target`` and return the table."""
    from lastro.streaming.merge import merge_newest

    out = target or scratch_path(spark, "current-contracts")
    return merge_newest(spark, _loans(spark, folder), out, "numero_contrato", "carga_em")


def contract_change_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge every catalog load into the contract history at ``target`` and
    return all versions with their periods of validity."""
    out = target or scratch_path(spark, "contract-history")
    history.extend_history(spark, _loans(spark, folder), out)
    return history.read_history(spark, out)


def repayment_vintages(spark: SparkSession, folder: str) -> DataFrame:
    return repayments.repayment_vintages(_loans(spark, folder), _docs(spark, folder))


def connected_client_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return exposure.connected_client_exposure(_loans(spark, folder), _holders(spark, folder))


def lookup_product_names(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.lookup_product_names(_loans(spark, folder), _products(spark, folder))


def bonus_totals_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.bonus_totals_by_product(_loans(spark, folder))


def contracts_due_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.contracts_due_by_month(_loans(spark, folder))


def top_companies_by_exposure(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return catalog.top_companies_by_exposure(_loans(spark, folder), k)


def validate_loan_contracts(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    target = quarantine or scratch_path(spark, "contract-rules-quarantine")
    return catalog.quarantine_invalid_contracts(_loans(spark, folder), _products(spark, folder), target)


def preview_contracts(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    return catalog.preview_contracts(_loans(spark, folder), n)


def approx_distinct_companies_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.approx_distinct_companies_by_product(_loans(spark, folder))


def contracts_with_holders(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.contracts_with_holders(_loans(spark, folder), _holders(spark, folder))


def query_catalog(spark: SparkSession, folder: str, database: str = "catalogo", table: str = "loan_contracts",
                  view: str = "contracts", sql: str | None = None) -> DataFrame:
    """Register the folder's ``table`` in the session catalog under
    ``database`` and run ``sql`` over it as view ``view``."""
    from lastro.sources.catalog import register_folder_table

    name = register_folder_table(spark, folder, database, table)
    return catalog.query_catalog(spark, name, view, sql)


def load_contract_records_json(spark: SparkSession, folder: str, staging: str | None = None) -> DataFrame:
    from lastro.sources.json_records import CONTRACT_RECORD_SCHEMA, round_trip_json_lines

    out = staging or scratch_path(spark, "contracts-jsonl")
    return round_trip_json_lines(_loans(spark, folder), out, CONTRACT_RECORD_SCHEMA)


# ----------------------------------------------------------- holders, slips


def current_holders(spark: SparkSession, folder: str) -> DataFrame:
    return holders.current_holders(_holders(spark, folder))


def holder_groups(spark: SparkSession, folder: str) -> DataFrame:
    return holders.holder_groups(_holders(spark, folder))


def holder_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return holders.holder_name_conflicts(_holders(spark, folder))


def dedupe_slips(spark: SparkSession, folder: str) -> DataFrame:
    return slips.dedupe_slips(_slips(spark, folder))


def slip_totals_by_account(spark: SparkSession, folder: str) -> DataFrame:
    return slips.slip_totals_by_account(_slips(spark, folder))


def slips_by_due_month(spark: SparkSession, folder: str) -> DataFrame:
    return slips.slips_by_due_month(_slips(spark, folder))


def orphan_slips(spark: SparkSession, folder: str) -> DataFrame:
    return slips.orphan_slips(_slips(spark, folder), _holders(spark, folder))


def match_slips_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    return slips.match_slips_by_branch(_holders(spark, folder), _slips(spark, folder))


def match_slips_by_account(spark: SparkSession, folder: str) -> DataFrame:
    return slips.match_slips_by_account(_holders(spark, folder), _slips(spark, folder))


def slip_holders_at_registration(spark: SparkSession, folder: str) -> DataFrame:
    return slips.slip_holders_at_registration(_slips(spark, folder), _holders(spark, folder))


def reconcile_instalments(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.reconcile_instalments(_docs(spark, folder), _loans(spark, folder), _slips(spark, folder))


def similar_holder_names(spark: SparkSession, folder: str) -> DataFrame:
    return names.similar_holder_names(_holders(spark, folder))


def contract_features_at_signing(spark: SparkSession, folder: str) -> DataFrame:
    return features.contract_features_at_signing(_loans(spark, folder), _slips(spark, folder))


def slips_registered_late(spark: SparkSession, folder: str) -> DataFrame:
    return slips.slips_registered_late(_slips(spark, folder))


def heavy_hitter_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return slips.heavy_hitter_accounts(_slips(spark, folder))


def approx_distinct_accounts_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    return slips.approx_distinct_accounts_by_branch(_slips(spark, folder))


# ---------------------------------------------------------------- telemetry


def decode_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    return telemetry.decode_telemetry(_telemetry(spark, folder))


def quarantine_telemetry(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    target = quarantine or scratch_path(spark, "telemetry-quarantine")
    return telemetry.write_quarantine(_telemetry(spark, folder), target)


def encode_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    return telemetry.encode_telemetry(_telemetry(spark, folder))


def dedupe_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    return telemetry.dedupe_telemetry(_telemetry(spark, folder))


def telemetry_hourly_stats(spark: SparkSession, folder: str) -> DataFrame:
    return telemetry.telemetry_hourly_stats(_telemetry(spark, folder))


def telemetry_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    return telemetry.telemetry_arrival_lag(_telemetry(spark, folder))


def telemetry_state_changes(spark: SparkSession, folder: str) -> DataFrame:
    return telemetry.telemetry_state_changes(_telemetry(spark, folder))


def state_time_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return telemetry.state_time_by_day(_telemetry(spark, folder))


def telemetry_waveform_stats(spark: SparkSession, folder: str) -> DataFrame:
    return telemetry.telemetry_waveform_stats(_telemetry(spark, folder))


def telemetry_signal_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return telemetry.telemetry_signal_quantiles(_telemetry(spark, folder))


def archive_telemetry_by_day(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    out = target or scratch_path(spark, "telemetry-archive")
    return telemetry.archive_telemetry_by_day(_telemetry(spark, folder), out)


# ------------------------------------------------------------ shared tables


def score_order_contracts(spark: SparkSession, folder: str, as_of: str = orders.ORDER_AS_OF) -> DataFrame:
    return orders.score_order_contracts(load(spark, folder, "orders"), load(spark, folder, "lineitem"), as_of)


def decode_event_props(spark: SparkSession, folder: str) -> DataFrame:
    return events.decode_event_props(load(spark, folder, "events"))


def decode_event_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    return events.decode_event_telemetry(load(spark, folder, "events"))


def match_customer_supplier(spark: SparkSession, folder: str) -> DataFrame:
    return events.match_customer_supplier(load(spark, folder, "customer"), load(spark, folder, "supplier"))


# -------------------------------------------------------------------- model


def default_risk_model(spark: SparkSession, folder: str, model_path: str | None = None, seed: int = 7) -> DataFrame:
    """Train the default-risk model, save it and score held-out contracts."""
    from lastro.plans import risk

    out = model_path or scratch_path(spark, "default-risk-model")
    return risk.default_risk_model(_loans(spark, folder), _products(spark, folder), out, seed)


def telemetry_gaps(spark: SparkSession, folder: str, min_gap_s: float = 900.0) -> DataFrame:
    """Event-time gaps above ``min_gap_s`` seconds per serial number."""
    return telemetry.telemetry_gaps(_telemetry(spark, folder), min_gap_s)
