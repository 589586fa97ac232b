"""Catalog tables addressed by database and name."""

from __future__ import annotations

from pyspark.sql import SparkSession

from lastro.sources.tables import table_path


def _table_info(spark: SparkSession, name: str) -> dict[str, str]:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    return {r.col_name: r.data_type for r in rows}


def register_folder_table(spark: SparkSession, folder: str, database: str, table: str) -> str:
    """Expose ``<folder>/<table>.parquet`` as the external catalog table
    ``database.table``; the data stays where it is.

    An existing external table with another location is re-pointed (only
    its catalog entry changes); a managed table of that name is never
    touched.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    name = f"{database}.{table}"
    location = table_path(folder, table)
    if spark.catalog.tableExists(name):
        info = _table_info(spark, name)
        if info.get("Location", "").rstrip("/").endswith(location.rstrip("/").split(":", 1)[-1]):
            return name
        if info.get("Type", "").upper() != "EXTERNAL":
            raise ValueError(f"{name} exists as a managed table; refusing to replace it")
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")
    return name
