"""Account holders: clean current records, economic groups, name checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.functions.text import clean_name, digits_only, pad_branch
from lastro.operators.graph import bipartite_components


def normalized_holders(holders: DataFrame) -> DataFrame:
    """Branch padded to four digits and holder id reduced to its digits."""
    return holders.select(
        pad_branch(F.col("agencia")).alias("agencia"),
        F.col("conta"),
        digits_only(F.col("cnpj")).alias("cnpj"),
        F.col("nome"),
        F.col("atualizado_em"),
    )


def current_holders(holders: DataFrame) -> DataFrame:
    """One clean, current record per (branch, account, holder id).

    The newest version wins (``max_by`` with map-side partial
    aggregation); only the winning name goes through Unicode NFC, so the
    Python step runs once per group rather than once per version.
    """
    latest = normalized_holders(holders).groupBy("agencia", "conta", "cnpj").agg(
        F.max_by(F.struct("nome", "atualizado_em"), F.struct("atualizado_em", "nome")).alias("v")
    )
    return latest.select("agencia", "conta", "cnpj", clean_name(F.col("v.nome")).alias("nome"), F.col("v.atualizado_em").alias("atualizado_em"))


def holder_name_conflicts(holders: DataFrame) -> DataFrame:
    """Holder ids recorded under more than one name.

    Names are compared in a canonical form (NFC, trimmed, single spaces,
    lower case).  Rows are reduced to distinct (id, name) pairs before the
    Python step and to distinct forms after it.
    """
    forms = (
        holders.where(F.col("cnpj").isNotNull() & F.col("nome").isNotNull())
        .select(digits_only(F.col("cnpj")).alias("cnpj"), "nome")
        .distinct()
        .select("cnpj", F.lower(clean_name(F.col("nome"))).alias("form"))
        .distinct()
    )
    grouped = forms.groupBy("cnpj").agg(F.count(F.lit(1)).alias("n"), F.collect_list("form").alias("names"))
    return grouped.where(F.col("n") >= 2).select("cnpj", F.array_sort("names").alias("names"))


def holder_groups(holders: DataFrame) -> DataFrame:
    """Economic groups: accounts linked through shared holders, transitively.

    ``group_id`` is the smallest holder id in the account's connected
    component (NULL when the account has no known holder) and
    ``group_accounts`` the number of accounts in that component.
    """
    h = normalized_holders(holders)
    accounts = h.select("agencia", "conta").distinct()
    edges = h.where(F.col("cnpj").isNotNull()).select("agencia", "conta", "cnpj")
    labels = bipartite_components(edges, ["agencia", "conta"], "cnpj")
    sized = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_accounts"))
    linked = labels.join(sized, "label")
    return accounts.join(linked, ["agencia", "conta"], "left").select(
        "agencia",
        "conta",
        F.col("label").alias("group_id"),
        F.coalesce(F.col("group_accounts"), F.lit(1)).cast("bigint").alias("group_accounts"),
    )


# ------------------------------------------------------- SQL statements
# Plain-SQL statements of the holder reports (DuckDB dialect).

CURRENT_HOLDERS_SQL = r"""
WITH n AS (
  SELECT CASE WHEN length(agencia) >= 4 THEN agencia ELSE lpad(agencia, 4, '0') END AS agencia, conta,
         regexp_replace(cnpj, '[^0-9]', '', 'g') AS cnpj, nome, atualizado_em FROM account_holders),
r AS (SELECT *, row_number() OVER (PARTITION BY agencia, conta, cnpj
                                   ORDER BY atualizado_em DESC, nome DESC NULLS LAST) AS rn FROM n)
SELECT agencia, conta, cnpj, trim(regexp_replace(nfc_normalize(nome), '\s+', ' ', 'g')) AS nome, atualizado_em
FROM r WHERE rn = 1
"""

HOLDER_NAME_CONFLICTS_SQL = r"""
WITH f AS (
  SELECT DISTINCT regexp_replace(cnpj, '[^0-9]', '', 'g') AS cnpj,
         lower(trim(regexp_replace(nfc_normalize(nome), '\s+', ' ', 'g'))) AS form
  FROM account_holders WHERE cnpj IS NOT NULL AND nome IS NOT NULL)
SELECT cnpj, list_sort(list(form)) AS names FROM f GROUP BY cnpj HAVING count(*) >= 2
"""
