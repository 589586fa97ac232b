"""Contracts built from orders and line items, scored by the contract rules.

Each order becomes one contract and each of its line items one payment, so
the scoring rules can be checked against a relational computation over the
same two tables.  Line items are grouped per order (a handful of rows per
key, partially collected before the shuffle) and sorted inside the array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.functions.documents import EARLY_SETTLEMENT
from lastro.operators.columns import with_computed_once
from lastro.plans.contracts import label_contracts, score_records

ORDER_AS_OF = "2001-07-26"
REGULAR_CODE = "PARCELA"
NOT_AGREED_DISCOUNT = 0.085


def order_contracts(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """One contract per order, in the shape ``label_contracts`` reads."""
    pay = F.struct(
        F.when(F.col("l_returnflag") == "R", F.lit(EARLY_SETTLEMENT)).otherwise(F.lit(REGULAR_CODE)).alias("codigo_pagamento"),
        F.col("l_extendedprice").cast("decimal(18,2)").cast("string").alias("valor_pagamento"),
        F.date_format("l_shipdate", "yyyy-dd-MM'T'HH:mm:ss").alias("data_pagamento"),
        F.when(F.col("l_discount") > NOT_AGREED_DISCOUNT, F.lit("true")).otherwise(F.lit("false")).alias("_flag"),
    )
    sort_key = F.struct("l_linenumber", "l_shipdate", "l_extendedprice")
    lines = lineitem.groupBy("l_orderkey").agg(
        F.array_sort(F.collect_list(F.struct(sort_key.alias("k"), pay.alias("p")))).alias("items"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    payments = F.transform(
        F.col("items"),
        lambda it: F.struct(
            it["p"]["codigo_pagamento"].alias("codigo_pagamento"),
            it["p"]["valor_pagamento"].alias("valor_pagamento"),
            it["p"]["data_pagamento"].alias("data_pagamento"),
            (it["p"]["_flag"] == "false").alias("flag_false"),
        ),
    )
    o = orders.join(lines, orders["o_orderkey"] == lines["l_orderkey"], "left")
    empty = F.array().cast(
        "array<struct<codigo_pagamento:string,valor_pagamento:string,data_pagamento:string,flag_false:boolean>>"
    )
    o = with_computed_once(o, F.coalesce(payments, empty), "pagamentos")
    return o.select(
        "o_orderkey",
        F.lit(False).alias("malformed"),
        F.lpad(F.col("o_custkey").cast("string"), 14, "0").alias("cnpj_empresa"),
        F.col("o_totalprice").cast("decimal(18,2)").cast("string").alias("valor_operacao"),
        F.date_format("o_orderdate", "yyyy-MM-dd").alias("data_contratacao"),
        F.date_format(F.date_add(F.col("o_orderdate").cast("date"), 365), "yyyy-MM-dd").alias("data_vencimento"),
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("string").alias("quantidade_parcelas_pagas"),
        "pagamentos",
    )


def score_order_contracts(orders: DataFrame, lineitem: DataFrame, as_of: str = ORDER_AS_OF) -> DataFrame:
    """Score the order contracts as of ``as_of``: one row per scored order."""
    labels = label_contracts(order_contracts(orders, lineitem), as_of)
    return score_records(labels.where(F.col("outcome") == "scored"), keys=("o_orderkey",))


# ------------------------------------------------------- SQL statements
# The scoring rules restated relationally over orders and line items
# (DuckDB dialect): grouping with bool_or, an ordered double sum and the
# position-last ship date instead of array expressions.

SCORE_ORDER_CONTRACTS_SQL = """
WITH li AS (
  SELECT *, row_number() OVER (PARTITION BY l_orderkey
            ORDER BY l_linenumber NULLS FIRST, l_shipdate NULLS FIRST, l_extendedprice NULLS FIRST) AS pos
  FROM lineitem),
n AS (SELECT l_orderkey, count(*) AS n_lines FROM lineitem GROUP BY 1),
kept AS (SELECT * FROM li WHERE l_returnflag IS DISTINCT FROM 'R'),
agg AS (
  SELECT l_orderkey, count(*) AS n_kept,
         bool_or(l_extendedprice IS NULL) AS bad_amount,
         bool_or(coalesce(l_discount > 0.085, false)) AS not_agreed,
         list_reduce(list(CAST(CAST(l_extendedprice AS DECIMAL(18,2)) AS DOUBLE) ORDER BY pos), lambda a, b: a + b) AS total,
         arg_max_null(l_shipdate, pos) AS last_ship
  FROM kept GROUP BY 1)
SELECT o.o_orderkey,
       coalesce(lpad(CAST(o.o_custkey AS VARCHAR), 14, '0'), 'None') AS cnpj,
       coalesce(strftime(o.o_orderdate, '%Y-%m-%d'), 'None') AS data_contratacao,
       CAST(NULL AS VARCHAR) AS data_pagamento,
       coalesce(CAST(CAST(o.o_totalprice AS DECIMAL(18,2)) AS VARCHAR), 'None') AS valor_operacao,
       coalesce(strftime(o.o_orderdate + INTERVAL 365 DAY, '%Y-%m-%d'), 'None') AS data_vencimento,
       CAST(coalesce(n.n_lines, 0) AS VARCHAR) AS quantidade_parcelas_pagas,
       '1.5' AS pontuacao,
       strftime(a.last_ship, '%Y-%d-%mT%H:%M:%S') AS data_pgto_ultima_parcela,
       'True' AS adimplente,
       CAST(a.total AS VARCHAR) AS valor_pago,
       '' AS df1
FROM orders o JOIN agg a ON a.l_orderkey = o.o_orderkey LEFT JOIN n ON n.l_orderkey = o.o_orderkey
WHERE a.n_kept > 0 AND NOT a.bad_amount AND NOT a.not_agreed
  AND a.last_ship IS NOT NULL AND CAST(a.last_ship AS DATE) <> DATE '2001-07-26'
"""
