"""Runnable jobs of the build, each a function of (spark, base_dir) returning a DataFrame.

``base_dir`` is a directory holding the landed tables as ``<name>.parquet``.
Every job reads whole tables and derives everything else with Spark, so its
work grows with the feeds.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.functions.columns import MEASURE, repair_cnpj, wall_clock
from holdwise.operators import holdings as H
from holdwise.operators import lots as L
from holdwise.operators import marts as M
from holdwise.operators import movements as MV
from holdwise.operators import portfolio as P
from holdwise.operators import quality as Q
from holdwise.operators import staging as S
from holdwise.plans.build import Build
from holdwise.sources import feeds


def build_from(spark: SparkSession, base_dir: str) -> Build:
    return Build(feeds.raw_positions(spark, base_dir), feeds.raw_transactions(spark, base_dir))


# ---------------------------------------------------------------- staging


def stage_positions_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every detail delivery typed and flattened, unrepaired, one row per raw row."""
    return S.detail_contract_view(build_from(spark, base_dir).staged_detail)


def stage_positions_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every balances delivery conformed to quantity, price, amounts, taxes and valuation date."""
    return build_from(spark, base_dir).staged_balances.select(*S.BALANCES_CONTRACT_COLUMNS)


def stage_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivered movement conformed to direction, type, date, quantity and amounts."""
    return build_from(spark, base_dir).staged_transactions.select(*S.TRANSACTIONS_CONTRACT_COLUMNS)


# ---------------------------------------------------------------- lots


def latest_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest raw row of each (snapshot_id, investment_id, payload_kind), all raw columns unchanged.

    Rows are dealt out before they are compared: a task then sorts a part of the shuffle, not all that a file holds unpacked.
    """
    raw = feeds.raw_positions(spark, base_dir).repartition(*L.SYNC)
    keys = ["snapshot_id", "investment_id", "payload_kind"]
    out = L.latest_by(raw, keys, [wall_clock("ingested_at")])
    return out.select(*feeds.POSITION_COLUMNS)


def pair_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each lot's newest detail and balances joined, keeping one-sided lots."""
    return build_from(spark, base_dir).paired.select(
        "snapshot_id",
        "investment_id",
        "account_id",
        "party_id",
        "institution_id",
        "product_family",
        "snapshot_created_at",
        "ingested_at",
        "has_detail",
        "has_balances",
    )


def repair_tax_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct delivered CNPJ value with its repaired form (NULL when unrepairable)."""
    staged = build_from(spark, base_dir).staged_detail
    values = (
        staged.select(F.explode(F.array("issuer_cnpj", "debtor_cnpj", "fund_cnpj")).alias("raw_value"))
        .where(F.col("raw_value").isNotNull())
        .distinct()
    )
    return values.select("raw_value", repair_cnpj("raw_value").alias("repaired"))


def lot_natural_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each lot's natural key from its newest detail, after repairs."""
    return build_from(spark, base_dir).lots.select(
        "snapshot_id", "investment_id", "account_id", "product_family", "natural_key"
    )


def lot_missing_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per lot: a missing natural key and each missing family column, in order."""
    return build_from(spark, base_dir).lots.select(
        "snapshot_id", "investment_id", "product_family", F.col("missing_flags").alias("flags")
    )


def lot_valuation_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per lot with balances: net above gross, gross off quantity times price, placeholder tax."""
    return (
        build_from(spark, base_dir)
        .lots.where(F.col("has_balances"))
        .select("snapshot_id", "investment_id", "product_family", F.col("valuation_flags").alias("flags"))
    )


def duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Natural keys held by several ids in one sync and account, with agreement tests."""
    return build_from(spark, base_dir).duplicate_groups


def admit_lots(spark: SparkSession, base_dir: str) -> DataFrame:
    """One admission verdict per lot, with the zero-copy flag."""
    return build_from(spark, base_dir).lots.select(
        "snapshot_id",
        "investment_id",
        "account_id",
        "product_family",
        "natural_key",
        "admission",
        "zero_copy_dropped",
    )


CANONICAL_LOT_COLUMNS = [
    "snapshot_id",
    "investment_id",
    "account_id",
    "party_id",
    "institution_id",
    "institution_name",
    "connection_id",
    "product_family",
    "snapshot_created_at",
    "ingested_at",
    "has_detail",
    "has_balances",
    "natural_key",
    "holding_key",
    "admission",
    "isin_code",
    "issuer_cnpj",
    "debtor_cnpj",
    "fund_cnpj",
    "product_name",
    "ticker",
    "indexer",
    "issue_date",
    "due_date",
    "purchase_date",
    "quantity",
    "unit_price",
    "gross_amount",
    "net_amount",
    "income_tax",
    "transaction_tax",
    "currency",
    "reference_date",
    "lot_flags",
]


def canonical_lots(spark: SparkSession, base_dir: str) -> DataFrame:
    """The canonical lot table: paired, repaired, keyed, judged and flagged."""
    return build_from(spark, base_dir).lots.select(*CANONICAL_LOT_COLUMNS)


# ---------------------------------------------------------------- movements


def canonical_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One canonical row per (product_family, transaction_id): the newest valid delivery."""
    return build_from(spark, base_dir).canonical_transactions.select(*MV.CANONICAL_COLUMNS)


def attach_holding_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each canonical movement tied to its holding key."""
    return build_from(spark, base_dir).keyed_transactions.select(
        "product_family", "transaction_id", "investment_id", "account_id", "holding_key"
    )


def co_admitted_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Id pairs admitted together under one key with different gross."""
    return build_from(spark, base_dir).co_admitted_pairs


def dedup_reissued(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movements surviving cross-id de-duplication, with the re-issue flag."""
    return build_from(spark, base_dir).movements.select(
        "product_family", "transaction_id", "investment_id", "holding_key", "reissued"
    )


def rejected_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lots held back by admission and movements dropped as re-issued twins."""
    b = build_from(spark, base_dir)
    return MV.rejected_rows(b.lots, b.canonical_transactions, b.movements)


def categorize_movements(spark: SparkSession, base_dir: str) -> DataFrame:
    """User-facing category of each de-duplicated movement."""
    b = build_from(spark, base_dir)
    categories = feeds.movement_categories(spark, base_dir)
    return MV.categorize(b.movements, categories).select(
        "product_family", "transaction_id", "account_id", "holding_key", "transaction_type", "category"
    )


def monthly_cashflow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cash flow per customer, month, category and currency from de-duplicated movements."""
    b = build_from(spark, base_dir)
    categories = feeds.movement_categories(spark, base_dir)
    cat = MV.categorize(b.movements, categories).where(F.col("transaction_date").isNotNull())
    return cat.groupBy(
        "party_id",
        F.trunc("transaction_date", "MM").alias("month"),
        "category",
        "currency",
    ).agg(
        F.count(F.lit(1)).alias("n_movements"),
        F.sum("gross_amount").cast(MEASURE).alias("gross_total"),
    )


# ---------------------------------------------------------------- holdings


def sum_lots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admitted lots summed per sync, account, family and holding key."""
    return H.sum_lots(build_from(spark, base_dir).lots).select(
        "snapshot_id",
        "account_id",
        "product_family",
        "holding_key",
        "quantity",
        "gross_amount",
        "net_amount",
        "n_investment_ids",
        "investment_ids",
        "due_date",
        "has_zero_lot",
        "lot_flags",
    )


def weighted_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantity-weighted unit price of each holding row."""
    return H.sum_lots(build_from(spark, base_dir).lots).select(
        "snapshot_id", "account_id", "product_family", "holding_key", "unit_price"
    )


def replay_quantity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each holding's movements replayed over all time."""
    return H.replay_quantity(build_from(spark, base_dir).movements)


def reconcile_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replayed quantity attached to each holding row, with incomplete and stale verdicts."""
    return build_from(spark, base_dir).holding_rows.select(
        "snapshot_id",
        "account_id",
        "product_family",
        "holding_key",
        "quantity",
        "quantity_derived",
        "incomplete",
        "stale",
    )


def holding_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each holding row's neighbours and id arrivals and departures."""
    return build_from(spark, base_dir).holding_rows.select(
        "snapshot_id",
        "account_id",
        "product_family",
        "holding_key",
        "snapshot_created_at",
        "prev_gross",
        "next_gross",
        "prev_quantity",
        "next_quantity",
        "ids_arrived",
        "ids_departed",
    )


def holding_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final quality flags of every holding row."""
    return build_from(spark, base_dir).holding_rows.select(
        "snapshot_id", "account_id", "product_family", "holding_key", "flags"
    )


def resolve_quantity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published quantity and gross of each holding row, beside the reported ones."""
    return build_from(spark, base_dir).holding_rows.select(
        "snapshot_id",
        "account_id",
        "product_family",
        "holding_key",
        F.col("quantity_resolved").alias("quantity"),
        F.col("gross_resolved").alias("gross_amount"),
        F.col("quantity").alias("quantity_reported"),
        F.col("gross_amount").alias("gross_amount_reported"),
    )


MISSING_PATTERN = "%:missing"


def filter_by_flag(spark: SparkSession, base_dir: str, pattern: str = MISSING_PATTERN) -> DataFrame:
    """Holding rows with a flag matching a SQL LIKE pattern, and the matching flags."""
    rows = build_from(spark, base_dir).holding_rows
    return Q.filter_by_flag(rows, pattern).select(
        "snapshot_id", "account_id", "product_family", "holding_key", "matched"
    )


# ---------------------------------------------------------------- published


def fct_holdings_build(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_from(spark, base_dir).fct_holdings


def wealth_holdings_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every customer's current holdings, named and rounded."""
    b = build_from(spark, base_dir)
    return M.wealth_holdings(b.stored_holdings, b.dim_holding)


def wealth_movements_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The movements behind every customer's current holdings."""
    b = build_from(spark, base_dir)
    return M.wealth_movements(b.fct_movements, b.stored_holdings, b.dim_holding)


# ---------------------------------------------------------------- reports over all customers


def portfolio_exposure(
    spark: SparkSession, base_dir: str, start: date = date(2026, 5, 1), end: date = date(2026, 6, 30)
) -> DataFrame:
    """Value, holdings and customers per family, institution and indexer at each month end."""
    b = build_from(spark, base_dir)
    return P.portfolio_exposure(b.stored_holdings, b.dim_holding, start, end)


def tax_statement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Taxes withheld on each customer's movements by year, institution, family and direction."""
    return P.tax_statement(build_from(spark, base_dir).movements)


def quarantine_triage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined duplicates with what could settle them: redemptions, and the account's next sync."""
    b = build_from(spark, base_dir)
    return P.quarantine_triage(b.lots, b.movements)


def position_gains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost, gain, income tax and blocked amount of every current holding."""
    return P.position_gains(build_from(spark, base_dir).lots)


def portfolio_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly growth of each customer's holdings, judged by unit prices."""
    return P.portfolio_returns(build_from(spark, base_dir).fct_holdings)
