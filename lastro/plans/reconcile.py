"""Which payment slip each loan instalment was paid with."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastro.functions.amounts import slip_amount
from lastro.functions.dates import parse_slip_date
from lastro.functions.documents import EARLY_SETTLEMENT
from lastro.functions.text import branch_number
from lastro.operators.stored import stored
from lastro.plans.catalog import current_contracts
from lastro.plans.contracts import latest_payment_lines
from lastro.plans.slips import dedupe_slips

MAX_DAYS = 5
MAX_DIFFERENCE = 1  # amounts differ by less
DAYS_IN_CELL, AMOUNT_IN_CELL = 2 * MAX_DAYS, 2 * MAX_DIFFERENCE

ACCOUNT = ["branch", "account"]
SLIP_KIND = [*ACCOUNT, "due", "charged"]
PAYMENT_KIND = [*ACCOUNT, "paid_on", "paid"]


def _fitting_kinds(payments: DataFrame, slips: DataFrame) -> DataFrame:
    """Pairs of a kind of payment and a kind of slip that fit.

    A kind is all rows of one account, date and amount.  Kinds meet in cells of
    ten days and two units of money, so a hot account is spread over many cells,
    and a kind has at most 11 x 199 partners however many rows there are.
    """
    n_slips = slips.groupBy(*SLIP_KIND).agg(F.count(F.lit(1)).alias("n_slips"))
    n_payments = payments.groupBy(*PAYMENT_KIND).agg(F.count(F.lit(1)).alias("n_payments"))

    def cell_of(value: F.Column, size: int) -> F.Column:
        return F.floor(value / size).cast("long")

    def cells(value: F.Column, reach: int, size: int) -> F.Column:
        return F.sequence(cell_of(value - reach, size), cell_of(value + reach, size))

    day, cell = F.unix_date("paid_on"), [*ACCOUNT, "days_cell", "amount_cell"]
    n_payments = n_payments.withColumn("days_cell", F.explode(cells(day, MAX_DAYS, DAYS_IN_CELL)))
    n_payments = n_payments.withColumn("amount_cell", F.explode(cells(F.col("paid"), MAX_DIFFERENCE, AMOUNT_IN_CELL)))
    n_slips = n_slips.withColumns(
        {"days_cell": cell_of(F.unix_date("due"), DAYS_IN_CELL), "amount_cell": cell_of(F.col("charged"), AMOUNT_IN_CELL)}
    )
    fits = n_payments.join(n_slips, cell).drop("days_cell", "amount_cell").withColumns(
        {"days": F.abs(F.date_diff("paid_on", "due")), "difference": F.abs(F.col("paid") - F.col("charged"))}
    )
    return fits.where((F.col("days") <= MAX_DAYS) & (F.col("difference") < MAX_DIFFERENCE))


def _fits(payments: DataFrame, slips: DataFrame) -> DataFrame:
    """The fits that may be kept, one row per slip and payment.

    Within a kind, rows are taken in order.  When the slip at place r of its kind
    takes the payment at place q, the r - 1 slips before it are taken, by the q - 1
    payments before or by payments of other kinds.  So r exceeds q by at most the
    number of those others, and the other way round.  Only such places are paired:
    many equal slips and payments do not become all pairs of them.
    """
    kinds = _fitting_kinds(payments, slips)
    other_payments = F.sum("n_payments").over(Window.partitionBy(*SLIP_KIND)) - F.col("n_payments")
    other_slips = F.sum("n_slips").over(Window.partitionBy(*PAYMENT_KIND)) - F.col("n_slips")
    kinds = stored(kinds.select("*", other_payments.alias("other_payments"), other_slips.alias("other_slips")), "fitting-kinds")
    in_order = F.row_number().over(Window.partitionBy(*SLIP_KIND).orderBy("id_boleto"))
    slips = slips.join(kinds, SLIP_KIND, "left_semi").select("*", in_order.alias("r"))
    in_order = F.row_number().over(Window.partitionBy(*PAYMENT_KIND).orderBy("numero_contrato", "position"))
    payments = payments.join(kinds, PAYMENT_KIND, "left_semi").select("*", in_order.cast("long").alias("q"))
    first = F.greatest(F.lit(1), F.col("r") - F.col("other_payments"))
    last = F.least(F.col("n_payments"), F.col("r") + F.col("other_slips"))
    places = slips.join(kinds, SLIP_KIND).where(first <= last).withColumn("q", F.explode(F.sequence(first, last)))
    return places.join(payments, [*PAYMENT_KIND, "q"]).select("days", "difference", "id_boleto", "numero_contrato", "position")


def match_payments(payments: DataFrame, slips: DataFrame) -> DataFrame:
    """Pair payments with slips, best fits first, each used once.

    ``payments`` has ``branch``, ``account``, ``paid_on``, ``paid``,
    ``numero_contrato`` and ``position``; ``slips`` has ``branch``, ``account``,
    ``due``, ``charged`` and ``id_boleto``.  Going through all fits in order would
    take one task.  Instead every round keeps each fit that comes first for its
    slip and for its payment, which no other fit can prevent, and drops the fits
    that these rule out.  The result is the same.
    """
    rank = F.struct("days", "difference", "id_boleto", "numero_contrato", "position")
    slip, payment = Window.partitionBy("id_boleto"), Window.partitionBy("numero_contrato", "position")
    fits, kept = stored(_fits(payments, slips), "payment-fits"), []
    while not fits.isEmpty():
        firsts = fits.select("*", (rank == F.min(rank).over(slip)).alias("first_of_slip"))
        firsts = firsts.select("*", (F.col("first_of_slip") & (rank == F.min(rank).over(payment))).alias("kept")).drop("first_of_slip")
        taken = firsts.select("*", F.max("kept").over(payment).alias("payment_taken"))
        taken = taken.select("*", (F.col("payment_taken") | F.max("kept").over(slip)).alias("taken"))
        done = stored(taken.where(F.col("kept") | ~F.col("taken")).select(*fits.columns, "kept"), "payment-fits")
        kept.append(done.where("kept").drop("kept"))
        fits = done.where("not kept").drop("kept")
    return reduce(DataFrame.union, kept, fits).select("numero_contrato", "position", "id_boleto")


def reconcile_instalments(listing: DataFrame, loans: DataFrame, slips: DataFrame) -> DataFrame:
    """Each instalment of the current contracts with the slip it was paid with.

    A slip fits if it is on the contract's account, due at most ``MAX_DAYS`` days
    from the payment, and of almost the same amount, since slips often leave out
    cents.  Instalments without a slip stay, with nulls.
    """
    accounts = current_contracts(loans).select(
        "numero_contrato", branch_number(F.col("agencia_cliente")).alias("branch"), F.col("conta_cliente").alias("account")
    )
    lines = latest_payment_lines(listing).where(
        ~F.col("codigo_pagamento").eqNullSafe(EARLY_SETTLEMENT) & F.col("valor").isNotNull() & F.col("data_pagamento").isNotNull()
    )
    payments = stored(
        lines.join(accounts, "numero_contrato").select(
            "numero_contrato", "position", *ACCOUNT, F.col("data_pagamento").alias("paid_on"), F.col("valor").alias("paid")
        ),
        "instalments",
    )
    readable = dedupe_slips(slips).select(
        "id_boleto", branch_number(F.col("agencia")).alias("branch"), F.col("conta").alias("account"),
        parse_slip_date(F.col("data")).alias("due"), slip_amount(F.col("valor")).alias("charged"),
    ).where(F.col("due").isNotNull() & F.col("charged").isNotNull())
    readable = stored(readable, "readable-slips")
    paid_with = match_payments(payments, readable).join(readable.select("id_boleto", "due"), "id_boleto")
    return payments.join(paid_with, ["numero_contrato", "position"], "left").select(
        "numero_contrato", "position", F.col("paid").alias("valor"), F.col("paid_on").alias("data_pagamento"),
        "id_boleto", F.date_diff("paid_on", "due").alias("days_late"),
    )
