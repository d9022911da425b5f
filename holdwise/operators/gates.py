"""The staging rules that decide whether a build may go live, and the counts behind them.

Two rules are errors: envelope columns must be filled, and two deliveries of one grain
must not differ. The others are warnings. Counts of single rows are gathered by
``observe`` while a staged table is written or its failing rows are listed, so no table
is read again for them. Differing deliveries need one grouping of each raw feed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from holdwise.functions.columns import CNPJ_PATTERN, EPOCH, ISIN_PATTERN, YEAR_ONE, json_object, parse_json, required_wall_clock
from holdwise.operators import quality as Q
from holdwise.operators.staging import BANK, CREDIT, TREASURY

SEVERITY = {
    "envelope_null": Q.ERROR,
    "grain_conflict": Q.ERROR,
    "grain_repeat": Q.WARN,
    "redelivery": Q.WARN,
    "date_order": Q.WARN,
    "valuation": Q.WARN,
    "format": Q.WARN,
    "placeholder": Q.WARN,
    "required_empty": Q.WARN,
    "accepted_values": Q.WARN,
}
LEDGER_COLUMNS = ["product_family", "party_id", "institution_id", "snapshot_id", "investment_id", "ingested_at"]


def _how_many(conditions: Sequence[Column]) -> Column:
    """How many of the conditions hold for a row; an unknown one doesn't."""
    return sum((F.coalesce(c, F.lit(False)).cast("int") for c in conditions), F.lit(0))


def _envelope_nulls() -> list[Column]:
    return [F.col(c).isNull() for c in Q.ENVELOPE_NOT_NULL]


def detail_failures() -> dict[str, Column]:
    """For each rule on staged detail rows, how often a row breaks it."""
    formats = [(c, CNPJ_PATTERN) for c in Q.CNPJ_COLUMNS] + [("isin_code", ISIN_PATTERN)]
    empty = lambda c: F.col(c).isNull() | (F.trim(F.col(c).cast("string")) == "")
    return {
        "envelope_null": _how_many(_envelope_nulls()),
        "date_order": _how_many([Q.failed(r) for r in Q.date_order_rules()]),
        "format": _how_many([~F.col(c).rlike(pattern) for c, pattern in formats]),
        "placeholder": _how_many([F.col("product_family").isin(BANK, CREDIT, TREASURY) & (F.col("purchase_date") == F.lit(YEAR_ONE).cast("date"))]),
        "required_empty": _how_many(
            [F.col("payload_valid") & (F.col("product_family") == fam) & empty(c) for fam, cols in Q.REQUIRED_DETAIL.items() for c in cols]
        ),
        "accepted_values": _how_many([Q.failed(r) for r in Q.enum_rules(Q.DETAIL_ENUMS)]),
    }


def balances_failures() -> dict[str, Column]:
    """For each rule on staged balances rows, how often a row breaks it."""
    return {"envelope_null": _how_many(_envelope_nulls()), "valuation": _how_many([Q.failed(r) for r in Q.valuation_rules()])}


def transaction_failures(types: Mapping[str, Sequence[str]] = Q.TRANSACTION_TYPES) -> dict[str, Column]:
    """For each rule on staged movements, how often a row breaks it; ``types`` lists each family's transaction types."""
    known = F.lit(False)
    for family, names in types.items():
        known |= (F.col("product_family") == family) & F.col("transaction_type").isin(*names)
    unknown_type = F.col("transaction_type").isNotNull() & ~F.coalesce(known, F.lit(False))
    return {
        "envelope_null": _how_many([*_envelope_nulls(), F.col("payload_valid") & F.col("transaction_id").isNull()]),
        "placeholder": _how_many([F.col("transaction_date") == F.lit(EPOCH).cast("date")]),
        "accepted_values": _how_many([~F.col("movement_type").isin(*Q.MOVEMENT_TYPES), unknown_type]),
    }


def observed(df: DataFrame, failures: Mapping[str, Column]) -> tuple[DataFrame, Observation]:
    """``df`` unchanged, and the total of each rule's failures once an action has read it."""
    totals = Observation()
    return df.observe(totals, *[F.coalesce(F.sum(c), F.lit(0)).alias(rule) for rule, c in failures.items()]), totals


def failing_rows(staged: DataFrame, failures: Mapping[str, Column], table: str) -> DataFrame:
    """One ledger row for each staged row and warning rule that it breaks, with ``n_fail``."""
    broken = [F.struct(F.lit(rule).alias("rule"), c.alias("n_fail")) for rule, c in failures.items() if SEVERITY[rule] == Q.WARN]
    rows = F.filter(F.array(*broken), lambda x: x["n_fail"] > 0)
    return staged.select(F.lit(table).alias("table"), *LEDGER_COLUMNS, F.inline(rows))


# ---------------------------------------------------------------- deliveries of one grain


def content_digest(df: DataFrame) -> Column:
    """A digest of all columns of a raw row; lengths keep neighbouring values apart, and a null differs from all texts."""
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(c), F.lit(":"), c), F.lit("-")) for c in df.columns]), 256)


def _marks(df: DataFrame) -> list[Column]:
    """96 bits of hashes that tell raw rows apart; being numbers, they are compared without sorting."""
    absent = F.array(*[F.isnull(c) for c in df.columns])  # hashes pass over nulls
    return [F.xxhash64(absent, *df.columns).alias("_long"), F.hash(absent, *df.columns).alias("_short")]


def _counted(keyed: DataFrame) -> DataFrame:
    """Rows are dealt out by sync, so that later groupings by lot find them together."""
    keys, same = [c for c in keyed.columns if c not in ("_long", "_short")], lambda c: F.min(c) == F.max(c)
    return keyed.repartition("snapshot_id").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"), (same("_long") & same("_short")).alias("alike")
    )


def position_grains(raw_positions: DataFrame) -> DataFrame:
    """Deliveries per (kind, sync, lot, arrival), and whether all of them are equal in every column."""
    return _counted(
        raw_positions.where(F.col("payload_kind").isin("detail", "balances")).select(
            F.col("payload_kind").alias("kind"),
            "snapshot_id",
            "investment_id",
            required_wall_clock("ingested_at", "ingested_at").alias("ingested_at"),
            *_marks(raw_positions),
        )
    )


def transaction_grains(raw_transactions: DataFrame) -> DataFrame:
    """Deliveries per (endpoint, sync, lot, transaction) with a readable payload, and whether all are equal."""
    parsed = parse_json("transaction_json")
    return _counted(
        raw_transactions.select(
            F.col("payload_source").alias("kind"),
            "snapshot_id",
            "investment_id",
            json_object(parsed, "$", "transactionId:string")["transactionId"].alias("transaction_id"),
            *_marks(raw_transactions),
            parsed.isNotNull().alias("valid"),
        )
        .where("valid")
        .drop("valid")
    )


def grain_failures(raw_positions: DataFrame, raw_transactions: DataFrame) -> dict[str, int]:
    """Grain values delivered differently, grain values merely repeated, and superseded position deliveries."""
    several = F.col("n_rows") > 1
    counts = [F.count_if(several & ~F.col("alike")), F.count_if(several & F.col("alike"))]
    lots = position_grains(raw_positions).groupBy("kind", "snapshot_id", "investment_id").agg(
        counts[0].alias("conflict"), counts[1].alias("repeat"), (F.sum("n_rows") - 1).alias("superseded")
    )
    p = lots.agg(F.sum("conflict"), F.sum("repeat"), F.sum("superseded")).first()
    t = transaction_grains(raw_transactions).agg(*counts).first()
    return {"grain_conflict": (p[0] or 0) + t[0], "grain_repeat": (p[1] or 0) + t[1], "redelivery": p[2] or 0}


def add_up(*counts: Mapping[str, int]) -> dict[str, int]:
    """Failures of every staging rule over all tables, zeros included."""
    return {rule: sum(int(c.get(rule, 0)) for c in counts) for rule in SEVERITY}
