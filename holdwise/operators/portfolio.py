"""Reports over the published tables: exposure by month end, returns, withheld taxes, and open duplicate conflicts."""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdwise.functions.columns import MEASURE, MONEY
from holdwise.operators.marts import latest_sync_rows


def month_ends(start: date, end: date) -> list[date]:
    """The last days of months that lie between ``start`` and ``end``, both included."""
    months = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    days = [date(m // 12, m % 12 + 1, calendar.monthrange(m // 12, m % 12 + 1)[1]) for m in months]
    return [d for d in days if start <= d <= end]


def portfolio_exposure(fct_holdings: DataFrame, dim_holding: DataFrame, start: date, end: date) -> DataFrame:
    """Value, holdings and customers by family, institution, indexer and currency at each month end.

    An account counts, family by family, with the latest sync begun by that day.
    The reported gross is summed, since replayed quantities are not as of a day.
    """
    series = ["account_id", "product_family"]
    sync = F.struct("snapshot_created_at", "snapshot_id")
    began = F.to_date("snapshot_created_at")
    chosen = fct_holdings.groupBy(*series).agg(
        F.array(
            *[
                F.struct(F.lit(d).alias("as_of"), F.max(F.when(began <= F.lit(d), sync)).alias("sync"))
                for d in month_ends(start, end)
            ]
        ).alias("_chosen")
    )
    syncs = chosen.select(*series, F.inline("_chosen")).select(*series, "as_of", "sync.*").where("snapshot_id IS NOT NULL")
    held = fct_holdings.select(
        *series, "snapshot_created_at", "snapshot_id", "holding_key", "party_id", "institution_id", "currency", "gross_amount_reported"
    ).join(syncs, [*series, "snapshot_created_at", "snapshot_id"])
    described = held.join(
        dim_holding.select("product_family", "holding_key", "indexer"), ["product_family", "holding_key"], "left"
    )
    return described.groupBy("as_of", "product_family", "institution_id", "indexer", "currency").agg(
        F.count_distinct("party_id").alias("n_parties"),
        F.count(F.lit(1)).alias("n_holdings"),
        F.sum("gross_amount_reported").cast(MEASURE).alias("gross_amount"),
    )


def tax_statement(movements: DataFrame) -> DataFrame:
    """Taxes withheld on each customer's movements by calendar year; undated movements have a NULL year."""
    return movements.groupBy(
        "party_id", "institution_id", "product_family", F.year("transaction_date").alias("year"), "movement_type", "currency"
    ).agg(
        F.count(F.lit(1)).alias("n_movements"),
        *[F.sum(c).cast(MEASURE).alias(c) for c in ("gross_amount", "income_tax", "transaction_tax", "net_amount")],
    )


def quarantine_triage(lots: DataFrame, movements: DataFrame) -> DataFrame:
    """Each key with quarantined lots in a sync: the conflicting values, and what could settle them.

    ``n_exits`` counts the holding's redemptions since the account's sync before;
    ``next_outcome`` says what became of the key in the account's next sync, and
    ``moved_ids`` which of the quarantined ids then show another gross amount.
    """
    account = Window.partitionBy("account_id").orderBy("_began", "snapshot_id")
    syncs = (
        lots.groupBy("account_id", "snapshot_id")
        .agg(F.max("snapshot_created_at").alias("_began"))
        .select(
            "account_id",
            "snapshot_id",
            F.to_date("_began").alias("_day"),
            F.lag(F.to_date("_began")).over(account).alias("_day_before"),
            F.lead("snapshot_id").over(account).alias("_next"),
        )
    )
    key = ["product_family", "account_id", "snapshot_id", "natural_key"]
    later = lots.select(
        "product_family",
        "account_id",
        F.col("snapshot_id").alias("_next"),
        "natural_key",
        "investment_id",
        F.col("gross_amount").alias("_later_gross"),
        "admission",
    )
    held_back = lots.where(F.col("admission") == "quarantine").select(*key, "investment_id", "gross_amount")
    members = held_back.join(syncs, ["account_id", "snapshot_id"]).join(
        later.select("product_family", "account_id", "_next", "investment_id", "_later_gross", F.lit(True).alias("_there")),
        ["product_family", "account_id", "_next", "investment_id"],
        "left",
    )
    moved = F.col("_there") & ~F.col("gross_amount").eqNullSafe(F.col("_later_gross"))
    groups = members.groupBy(*key, "_day", "_day_before", "_next").agg(
        F.array_sort(F.collect_list(F.struct("investment_id", F.col("gross_amount").cast(MONEY).alias("gross")))).alias("_lots"),
        F.array_sort(F.collect_list(F.when(moved, F.col("investment_id")))).alias("moved_ids"),
    )
    outcomes = later.groupBy("product_family", "account_id", "_next", "natural_key").agg(
        F.bool_or(F.col("admission") == "quarantine").alias("_again")
    )
    exits = (
        movements.where((F.col("movement_type") == "SAIDA") & F.col("transaction_date").isNotNull())
        .groupBy("product_family", "account_id", F.col("holding_key").alias("natural_key"), "transaction_date")
        .agg(F.count(F.lit(1)).alias("_exits"))
    )
    series = ["product_family", "account_id", "natural_key"]
    since = F.col("_day_before").isNull() | (F.col("transaction_date") > F.col("_day_before"))
    n_exits = (
        groups.select(*key, "_day", "_day_before")
        .join(exits, series)
        .where(since & (F.col("transaction_date") <= F.col("_day")))
        .groupBy(*key)
        .agg(F.sum("_exits").alias("n_exits"))
    )
    return (
        groups.join(outcomes, ["product_family", "account_id", "_next", "natural_key"], "left")
        .join(n_exits, key, "left")
        .select(
            *key,
            F.col("_lots.investment_id").alias("investment_ids"),
            F.col("_lots.gross").alias("gross_amounts"),
            F.coalesce("n_exits", F.lit(0)).alias("n_exits"),
            F.when(F.col("_next").isNull(), "pending")
            .when(F.col("_again").isNull(), "gone")
            .when(F.col("_again"), "quarantined")
            .otherwise("resolved")
            .alias("next_outcome"),
            "moved_ids",
        )
    )


def position_gains(lots: DataFrame) -> DataFrame:
    """What each current holding cost, has gained, owes in income tax and has blocked.

    A lot's cost is its reported quantity at its purchase price; funds and equities have
    none. The gain covers only lots with both a cost and a gross amount, so a missing cost
    never looks like a profit. Only admitted lots of each account's latest sync count.
    """
    cost = F.col("quantity").cast("double") * F.col("purchase_unit_price").cast("double")
    rounded = lambda value, name: F.round(F.sum(value), 2).alias(name)
    return (
        latest_sync_rows(lots.where("admission = 'admit'"))
        .groupBy("account_id", "product_family", "holding_key")
        .agg(
            F.min("party_id").alias("party_id"),
            rounded(cost, "cost_amount"),
            rounded(F.col("gross_amount").cast("double") - cost, "gain_amount"),
            rounded(F.col("income_tax").cast("double"), "income_tax"),
            rounded(F.col("blocked_amount").cast("double"), "blocked_amount"),
        )
        .select("party_id", "account_id", "product_family", "holding_key", "cost_amount", "gain_amount", "income_tax", "blocked_amount")
    )


def portfolio_returns(fct_holdings: DataFrame) -> DataFrame:
    """What each customer's holdings returned month by month, by unit price.

    A holding grows from its last usable row before the month, or its first in the month if
    there is none, to its last in the month. Growth is weighted by the gross amount at the
    start, so buying and selling don't change it. Rows whose price contradicts the gross
    amount, or without a positive price and gross amount, are not usable.
    """
    series, sync = ["account_id", "product_family", "holding_key"], ["snapshot_created_at", "snapshot_id"]
    usable = fct_holdings.where(
        ~F.array_contains("data_quality_flags", "gross:not_quantity_times_price") & (F.col("unit_price") > 0) & (F.col("gross_amount_reported") > 0)
    )
    row = F.struct(*sync, "unit_price", "gross_amount_reported", "currency", "party_id")
    months = usable.groupBy(*series, F.trunc("snapshot_created_at", "MM").alias("month")).agg(F.min(row).alias("_first"), F.max(row).alias("_end"))
    before = F.lag("_end").over(Window.partitionBy(*series).orderBy("month"))
    spans = months.withColumn("_start", F.coalesce(before, "_first")).where("_start.snapshot_id <> _end.snapshot_id")
    weight = F.col("_start.gross_amount_reported").cast("double")
    growth = F.col("_end.unit_price").cast("double") / F.col("_start.unit_price").cast("double")
    return spans.groupBy(F.col("_end.party_id").alias("party_id"), "month", F.col("_start.currency").alias("currency")).agg(
        F.count(F.lit(1)).alias("n_holdings"),
        F.sum("_start.gross_amount_reported").cast(MEASURE).alias("start_amount"),
        (F.sum(weight * growth) / F.sum(weight)).alias("growth"),
    )
