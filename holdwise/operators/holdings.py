"""Holdings: admitted lots summed per sync, replayed against movements, and flagged.

A holding row is (snapshot_id, account_id, product_family, holding_key). Its
time series runs per (account_id, product_family, holding_key); the replay of
movements covers all time for the same key, so every sync of a holding gets
the same derived quantity. Both the replay and the timeline cluster on that
key, so the reconcile join between them needs no extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdwise.functions.columns import MEASURE, as_double, effective_date, flag_list, signed_quantity

HOLDING_ROW = ["snapshot_id", "account_id", "product_family", "holding_key"]
HOLDING_SERIES = ["account_id", "product_family", "holding_key"]


def sum_lots(lots: DataFrame) -> DataFrame:
    """Sum admitted lots into holding rows.

    Sums skip NULLs; ids are listed sorted; due_date is the latest; a lot with
    NULL or zero gross marks ``has_zero_lot``; lot flags are concatenated. The
    price is quantity-weighted over lots with both a quantity and a price, and
    falls back to the plain mean when that is undefined.
    """
    admitted = lots.where(F.col("admission") == "admit")
    q = as_double("quantity")
    p = F.col("unit_price")
    both = q.isNotNull() & p.isNotNull()
    # Each lot's product is a double, as specified; the sums are exact decimals,
    # so the result does not depend on the order in which rows are combined.
    # The final division is in doubles (a decimal division would cut the scale).
    exact = "decimal(38,12)"
    sum_qp = F.sum(F.when(both, (q * p).cast(exact))).cast("double")
    sum_q = F.sum(F.when(both, F.col("quantity").cast(exact))).cast("double")
    weighted = F.when(sum_q != 0, sum_qp / sum_q)
    mean_price = F.sum(p.cast(exact)).cast("double") / F.count(p)
    return admitted.groupBy(*HOLDING_ROW).agg(
        F.sum("quantity").cast(MEASURE).alias("quantity"),
        F.sum("gross_amount").cast(MEASURE).alias("gross_amount"),
        F.sum("net_amount").cast(MEASURE).alias("net_amount"),
        F.count(F.lit(1)).alias("n_investment_ids"),
        F.sort_array(F.collect_list("investment_id")).alias("investment_ids"),
        F.max("due_date").alias("due_date"),
        F.bool_or(F.coalesce(F.col("gross_amount"), F.lit(0)) == 0).alias("has_zero_lot"),
        F.flatten(F.collect_list("lot_flags")).alias("lot_flags"),
        F.coalesce(weighted, mean_price).alias("unit_price"),
        F.min("reference_date").alias("reference_date"),
        F.min("snapshot_created_at").alias("snapshot_created_at"),
        F.min("party_id").alias("party_id"),
        F.min("institution_id").alias("institution_id"),
        F.min("institution_name").alias("institution_name"),
        F.min("currency").alias("currency"),
    )


def replay_quantity(movements: DataFrame, keys=HOLDING_SERIES) -> DataFrame:
    """Replay each holding's movements over all time.

    'ENTRADA' adds and anything else subtracts; a NULL quantity counts 0.
    Undated sells sort last and other undated movements first. Movements net
    per day before the running total, which gives the lowest running total.
    ``keys`` names the series (a holding by default; an investment id for audits).
    """
    keys = list(keys)
    m = movements.repartition(*keys).select(
        *keys,
        effective_date("transaction_date", "movement_type").alias("effective_date"),
        signed_quantity("quantity", "movement_type").alias("signed_quantity"),
        F.col("quantity").isNotNull().alias("has_quantity"),
    )
    daily = m.groupBy(*keys, "effective_date").agg(
        F.sum("signed_quantity").cast(MEASURE).alias("day_net"),
        F.count(F.when(F.col("has_quantity"), 1)).alias("n_qty"),
    )
    w = Window.partitionBy(*keys).orderBy("effective_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = daily.withColumn("running_total", F.sum("day_net").over(w))
    return running.groupBy(*keys).agg(
        F.sum("day_net").cast(MEASURE).alias("quantity_derived"),
        F.min("running_total").cast(MEASURE).alias("min_running_total"),
        F.sum("n_qty").alias("n_qty_receipts"),
    )


def reconcile(holdings: DataFrame, replay: DataFrame) -> DataFrame:
    """Attach the replayed quantity and decide incomplete and stale."""
    j = holdings.join(replay, HOLDING_SERIES, "left")
    incomplete = (
        F.col("min_running_total").isNull()
        | (F.col("min_running_total") < F.lit(-0.001))
        | (F.coalesce(F.col("n_qty_receipts"), F.lit(0)) == 0)
    )
    stale = ~incomplete & F.coalesce(
        F.abs(F.col("quantity") - F.col("quantity_derived")) >= F.lit(0.001), F.lit(False)
    )
    return j.withColumns({"incomplete": incomplete, "stale": stale})


def timeline(holdings: DataFrame) -> DataFrame:
    """Neighbours' gross and quantity, and whether ids arrived or departed since the previous sync."""
    w = Window.partitionBy(*HOLDING_SERIES).orderBy("snapshot_created_at", "snapshot_id")
    prev_ids = F.lag("investment_ids").over(w)
    t = holdings.withColumns(
        {
            "prev_gross": F.lag("gross_amount").over(w),
            "next_gross": F.lead("gross_amount").over(w),
            "prev_quantity": F.lag("quantity").over(w),
            "next_quantity": F.lead("quantity").over(w),
            "_prev_ids": prev_ids,
        }
    )
    return t.withColumns(
        {
            "ids_arrived": F.coalesce(
                F.size(F.array_except("investment_ids", "_prev_ids")) > 0, F.lit(False)
            )
            & F.col("_prev_ids").isNotNull(),
            "ids_departed": F.coalesce(
                F.size(F.array_except("_prev_ids", "investment_ids")) > 0, F.lit(False)
            )
            & F.col("_prev_ids").isNotNull(),
        }
    ).drop("_prev_ids")


def holding_signals() -> list:
    gross = F.col("gross_amount")
    q = F.col("quantity")
    return [
        (F.col("n_investment_ids") > 1, "investment_id:multiple"),
        ((F.col("n_investment_ids") > 1) & F.col("has_zero_lot"), "lot:zero_kept"),
        (
            (gross == 0)
            & (F.col("prev_gross") > 0)
            & (F.col("next_gross") > 0)
            & (q == F.col("prev_quantity"))
            & (q == F.col("next_quantity")),
            "gross:zero_transient",
        ),
        (F.col("ids_arrived") & F.col("ids_departed"), "investment_id:replaced"),
        (F.col("incomplete"), "movements:incomplete"),
        (F.col("stale"), "quantity_reported:stale"),
        (
            (F.col("due_date") < F.col("reference_date")) & (F.coalesce(gross, F.lit(0)) > 0),
            "holding:matured",
        ),
    ]


def with_holding_flags(t: DataFrame) -> DataFrame:
    """Lot flags plus the seven holding signals, distinct and sorted; empty, never NULL."""
    flags = F.array_sort(
        F.array_distinct(F.concat(F.coalesce("lot_flags", F.array().cast("array<string>")), flag_list(*holding_signals())))
    )
    return t.withColumn("flags", flags)


def resolve_quantity(flagged: DataFrame) -> DataFrame:
    """Choose the published quantity and recompute gross from it.

    Without 'movements:incomplete' the replay wins, else the reported quantity.
    With it, a row that also fails its own gross identity takes gross / price
    (the quantity is the odd field out); otherwise the reported quantity.
    """
    flags = F.col("flags")
    q_rep = as_double("quantity")
    price = F.col("unit_price")
    gross = as_double("gross_amount")
    resolved = (
        F.when(
            ~F.array_contains(flags, "movements:incomplete"),
            F.coalesce(as_double("quantity_derived"), q_rep),
        )
        .when(
            F.array_contains(flags, "gross:not_quantity_times_price") & gross.isNotNull() & (price > 0),
            gross / price,
        )
        .otherwise(q_rep)
    )
    return flagged.withColumns(
        {
            "quantity_resolved": resolved,
            "gross_resolved": resolved * price,
        }
    )


def build_holdings(lots: DataFrame, survivors: DataFrame) -> DataFrame:
    """Holding rows with replay, timeline, flags and resolved quantity, from canonical lots and de-duplicated movements.

    Lots are dealt out by series before they are summed, so one shuffle serves the sums, the replay's join and the timeline.
    """
    summed = sum_lots(lots.repartition(*HOLDING_SERIES))
    replay = replay_quantity(survivors)
    return resolve_quantity(with_holding_flags(timeline(reconcile(summed, replay))))
