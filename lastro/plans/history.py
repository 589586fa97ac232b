"""Every version of each catalog contract, kept in a table that later loads extend.

A load may arrive late and fall between two others, even between two equal ones
that count as a single version so far.  The table therefore keeps the times of
all loads behind a version (``seen``), from which versions can be cut again.

Each merge writes only the contracts that it brings, with all their versions,
as the next part of the table; readers take a contract from its newest part.  A
part counts once it is complete, so a merge that fails can be run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lastro.plans.catalog import CONTRACT_COLUMNS
from lastro.sinks import fs

KEY, LOADED = "numero_contrato", "carga_em"
VALUES = [c for c in CONTRACT_COLUMNS if c not in (KEY, LOADED)]
PART = "part="


def versions_of(loads: DataFrame) -> DataFrame:
    """The versions of every contract, from all of its loads.

    Loads alike in number and time are copies.  A load that differs from the one
    before it in any column but the time starts a version.
    """
    in_order = Window.partitionBy(KEY).orderBy(LOADED)
    before = F.lag(F.struct(*VALUES)).over(in_order)
    rows = loads.dropDuplicates([KEY, LOADED]).select(KEY, LOADED, *VALUES, before.alias("before"))
    changed = F.array_compact(F.array(*(F.when(~F.col(c).eqNullSafe(F.col("before")[c]), F.lit(c)) for c in VALUES)))
    none = F.array().cast("array<string>")
    rows = rows.withColumn("changed", F.when(F.col("before").isNotNull(), changed).otherwise(none)).withColumn(
        "starts", F.col("before").isNull() | (F.size("changed") > 0)
    )
    rows = rows.select("*", F.count_if("starts").over(in_order).cast("int").alias("version"))
    first = F.min_by(F.struct("changed", *VALUES), LOADED).alias("v")
    versions = rows.groupBy(KEY, "version").agg(first, F.array_sort(F.collect_list(LOADED)).alias("seen"))
    start = F.col("seen")[0]
    return versions.select(
        KEY,
        "version",
        start.alias("valid_from"),
        F.lead(start).over(Window.partitionBy(KEY).orderBy("version")).alias("valid_to"),
        "v.*",
        "seen",
    )


def _parts(spark: SparkSession, root: str) -> list[str]:
    names = [n for n in fs.list_children(spark, root) if n.startswith(PART)]
    return [f"{root}/{n}" for n in names if fs.exists(spark, f"{root}/{n}/_SUCCESS")]


def _stored_versions(spark: SparkSession, root: str, parts: list[str]) -> DataFrame:
    rows = spark.read.option("basePath", root).parquet(*parts)
    if len(parts) == 1:
        return rows.drop("part")
    newest = F.max("part").over(Window.partitionBy(KEY))
    return rows.select("*", newest.alias("newest")).where("part = newest").drop("part", "newest")


def extend_history(spark: SparkSession, loads: DataFrame, root: str) -> None:
    """Merge new loads into the history at ``root``; how loads are grouped and ordered changes nothing."""
    parts = _parts(spark, root)
    rows = loads.select(KEY, LOADED, *VALUES)
    if parts:
        known = _stored_versions(spark, root, parts).join(rows.select(KEY).distinct(), KEY, "left_semi")
        rows = rows.unionByName(known.select(KEY, F.explode("seen").alias(LOADED), *VALUES))
    versions_of(rows).write.mode("overwrite").parquet(f"{root}/{PART}{len(parts) + 1:08d}")


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """The versions of all contracts in the history at ``root``."""
    return _stored_versions(spark, root, _parts(spark, root)).drop("seen")


# ------------------------------------------------------- SQL statements
# Plain-SQL statement of the history (DuckDB dialect).

CONTRACT_CHANGE_HISTORY_SQL = f"""
WITH loads AS (SELECT DISTINCT ON ({KEY}, {LOADED}) * FROM loan_contracts),
diff AS (
  SELECT *, row_number() OVER w = 1 AS is_first, list_filter([{", ".join(
      f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in VALUES)}], lambda x: x IS NOT NULL) AS diffs
  FROM loads WINDOW w AS (PARTITION BY {KEY} ORDER BY {LOADED}))
SELECT {KEY}, CAST(row_number() OVER w AS INTEGER) AS version, {LOADED} AS valid_from, lead({LOADED}) OVER w AS valid_to,
       CASE WHEN is_first THEN [] ELSE diffs END AS changed, {", ".join(VALUES)}
FROM diff WHERE is_first OR len(diffs) > 0
WINDOW w AS (PARTITION BY {KEY} ORDER BY {LOADED})
"""
