"""Exposure to groups of clients that are connected through accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro.functions.text import digits_only, pad_branch
from lastro.operators.graph import connected_components
from lastro.operators.stored import stored
from lastro.plans.catalog import current_contracts

# Accounts sort before clients, and by branch, then account number, so that the
# smallest node of a group is its smallest account.
ACCOUNT, CLIENT, BETWEEN = "A", "C", "\0"


def _account(branch: str, account: str) -> Column:
    return F.concat(F.lit(ACCOUNT), pad_branch(F.col(branch)), F.lit(BETWEEN), F.col(account))


def _client(tax_id: str) -> Column:
    digits = digits_only(F.col(tax_id))
    return F.when(digits != "", F.concat(F.lit(CLIENT), digits))


def connected_client_exposure(loans: DataFrame, holders: DataFrame) -> DataFrame:
    """Current loans added up over clients and accounts that are linked, directly or through others.

    Holder rows and contracts link a client to an account.  A group is named
    after its smallest account.  A contract belongs to the group of its account,
    also if its client is unknown.
    """
    contracts = stored(
        current_contracts(loans).select(
            _account("agencia_cliente", "conta_cliente").alias("account"), _client("cnpj_empresa").alias("client"), "valor_operacao"
        ),
        "exposure-contracts",
    )
    links = holders.select(_account("agencia", "conta").alias("account"), _client("cnpj").alias("client"))
    members = stored(connected_components(links.union(contracts.select("account", "client"))), "exposure-groups")
    sizes = members.groupBy("component").agg(
        F.count_if(F.col("node").startswith(CLIENT)).alias("n_clients"), F.count_if(F.col("node").startswith(ACCOUNT)).alias("n_accounts")
    )
    # one row per account, so that a hot account is added up before it is joined
    lent = contracts.groupBy("account").agg(F.count(F.lit(1)).alias("n"), F.sum("valor_operacao").alias("total"))
    placed = lent.join(members, F.col("account") == F.col("node"), "left")
    groups = placed.groupBy(F.coalesce("component", "account").alias("component")).agg(
        F.sum("n").alias("n_contracts"), F.sum("total").cast("decimal(38,2)").alias("total_operacao")
    )
    groups = stored(groups.join(sizes, "component", "left"), "exposure")
    everything = groups.agg(F.sum("total_operacao")).first()[0]
    share = F.col("total_operacao").cast("double") / F.lit(float(everything)) if everything else F.lit(None).cast("double")
    name = F.substring("component", 2, 1 << 30)
    return groups.select(
        F.substring_index(name, BETWEEN, 1).alias("agencia"),
        F.substring_index(name, BETWEEN, -1).alias("conta"),
        F.coalesce("n_clients", F.lit(0)).cast("long").alias("n_clients"),
        F.coalesce("n_accounts", F.lit(1)).cast("long").alias("n_accounts"),
        "n_contracts",
        "total_operacao",
        share.alias("share"),
    )
