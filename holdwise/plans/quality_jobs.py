"""Quality jobs over the landed feeds: staging rules, ledgers and contract checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdwise.functions.columns import EPOCH, YEAR_ONE, CNPJ_PATTERN, ISIN_PATTERN, wall_clock
from holdwise.operators import gates
from holdwise.operators import marts as M
from holdwise.operators import quality as Q
from holdwise.operators.staging import BANK, CREDIT, TREASURY
from holdwise.plans.jobs import build_from
from holdwise.sources import feeds
from holdwise.sources.workspace import publish

TS_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
MOST_TRANSACTION_TYPES = 10_000  # a lookup of a few dozen rows; the rules list its values


def envelope_not_null_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL envelope values per feed and column, and NULL transaction ids in valid payloads (error rules)."""
    parts = []
    for feed, raw in (
        ("positions", feeds.raw_positions(spark, base_dir)),
        ("transactions", feeds.raw_transactions(spark, base_dir)),
    ):
        rules = [Q.Rule(c, Q.ERROR, F.col(c).isNull()) for c in Q.ENVELOPE_NOT_NULL]
        counted = raw.agg(
            F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in Q.ENVELOPE_NOT_NULL]
        )
        rows = F.array(
            *[F.struct(F.lit(r.name).alias("column"), F.col(r.name).alias("n_null")) for r in rules]
        )
        parts.append(
            counted.select(F.lit(feed).alias("feed"), F.col("_n").alias("n_rows"), F.inline(rows))
        )
    staged = build_from(spark, base_dir).staged_transactions
    parts.append(
        staged.agg(
            F.lit("transactions").alias("feed"),
            F.count(F.lit(1)).alias("n_rows"),
            F.lit("transaction_id").alias("column"),
            F.count_if(F.col("payload_valid") & F.col("transaction_id").isNull()).alias("n_null"),
        )
    )
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select(
        "feed", "column", "n_rows", "n_null", F.lit(Q.ERROR).alias("severity"), (F.col("n_null") > 0).alias("failed")
    )


def grain_uniqueness_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery keys occurring more than once: an error where the raw rows differ, a warning where one is repeated."""
    parts = []
    for feed, grains, key in (
        ("positions", gates.position_grains(feeds.raw_positions(spark, base_dir)), ["snapshot_id", "investment_id", "ingested_at"]),
        ("transactions", gates.transaction_grains(feeds.raw_transactions(spark, base_dir)), ["snapshot_id", "investment_id", "transaction_id"]),
    ):
        text = [F.date_format(c, TS_TEXT) if c == "ingested_at" else F.col(c) for c in key]
        parts.append(
            grains.where("n_rows > 1").select(
                F.lit(feed).alias("feed"),
                "kind",
                F.concat_ws("|", *[F.coalesce(t, F.lit("")) for t in text]).alias("grain_key"),
                "n_rows",
                F.when(F.col("alike"), Q.WARN).otherwise(Q.ERROR).alias("severity"),
            )
        )
    return parts[0].unionByName(parts[1])


def redelivery_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """One warn row per superseded copy of a lot payload delivered more than once for one sync.

    Copies are first counted per (key, arrival), which combines identical
    copies map-side; only the distinct arrivals of a key are then ranked, and
    each superseded copy is re-emitted from its count (all copies of older
    arrivals, all but one of the newest). No task holds every copy of a key.
    """
    key = ["payload_kind", "snapshot_id", "investment_id"]
    raw = feeds.raw_positions(spark, base_dir).select(*key, wall_clock("ingested_at").alias("ingested_at"))
    per_arrival = raw.groupBy(*key, "ingested_at").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*key)
    ranked = per_arrival.withColumn("newest_ingested_at", F.max("ingested_at").over(w))
    superseded = F.when(
        F.col("ingested_at").eqNullSafe(F.col("newest_ingested_at")), F.col("_n") - 1
    ).otherwise(F.col("_n"))
    return (
        ranked.withColumn("_copies", superseded.cast("int"))
        .where(F.col("_copies") > 0)
        .select(
            *key,
            F.explode(F.array_repeat(F.col("ingested_at"), F.col("_copies"))).alias("ingested_at"),
            "newest_ingested_at",
        )
    )


def format_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged tax ids that are not 14 digits and ISINs off their pattern, per family, column and value."""
    staged = build_from(spark, base_dir).staged_detail
    checks = [(c, CNPJ_PATTERN) for c in ("issuer_cnpj", "debtor_cnpj", "fund_cnpj")] + [
        ("isin_code", ISIN_PATTERN)
    ]
    items = F.array(
        *[
            F.when(~F.col(c).rlike(p), F.struct(F.lit(c).alias("column"), F.col(c).alias("value")))
            for c, p in checks
        ]
    )
    bad = staged.select("product_family", F.explode(F.filter(items, lambda x: x.isNotNull())).alias("b"))
    return bad.groupBy("product_family", "b.column", "b.value").agg(F.count(F.lit(1)).alias("n_rows"))


def placeholder_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Placeholder dates: year-one purchase dates in detail, epoch movement dates, per family."""
    b = build_from(spark, base_dir)
    det = (
        b.staged_detail.where(F.col("product_family").isin(BANK, CREDIT, TREASURY))
        .groupBy("product_family")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("purchase_date") == F.lit(YEAR_ONE).cast("date")).alias("n_fail"),
        )
        .withColumn("rule", F.lit("purchase_date_year_one"))
    )
    mov = (
        b.staged_transactions.groupBy("product_family")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("transaction_date") == F.lit(EPOCH).cast("date")).alias("n_fail"),
        )
        .withColumn("rule", F.lit("movement_date_epoch"))
    )
    return det.unionByName(mov).select("product_family", "rule", "n_rows", "n_fail")


def date_order_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detail rows whose issue, purchase and due dates contradict each other, one row per rule broken."""
    staged = build_from(spark, base_dir).staged_detail
    return Q.failing_rows(
        staged,
        Q.date_order_rules(),
        ["product_family", "snapshot_id", "investment_id", "ingested_at", "issue_date", "purchase_date", "due_date"],
    ).select(
        "product_family", "rule", "snapshot_id", "investment_id", "ingested_at", "issue_date", "purchase_date", "due_date"
    )


def valuation_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warn ledger of staged balances with net above gross or gross off quantity times price."""
    staged = build_from(spark, base_dir).staged_balances
    return Q.failing_rows(
        staged,
        Q.valuation_rules(),
        ["product_family", "snapshot_id", "investment_id", "ingested_at", "quantity", "unit_price", "gross_amount", "net_amount"],
    ).select(
        "product_family", "rule", "snapshot_id", "investment_id", "ingested_at", "quantity", "unit_price", "gross_amount", "net_amount"
    )


def accepted_values_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows outside each enum column's accepted values, per family (warn rules)."""
    b = build_from(spark, base_dir)
    counts = [
        Q.enum_counts(staged, enums).withColumn("table", F.lit(table))
        for table, staged, enums in (
            ("detail", b.staged_detail, Q.DETAIL_ENUMS),
            ("transactions", b.staged_transactions, Q.TRANSACTION_ENUMS),
        )
    ]
    return counts[0].unionByName(counts[1]).select("table", "product_family", "column", "n_rows", "n_outside")


def staging_quality_run(spark: SparkSession, base_dir: str, schema: str = "holdwise_audit") -> DataFrame:
    """Failures of every staging rule, zeros included; builds that break an error rule are not released.

    One pass over each staged table lists the rows that break warning rules, in
    ``<schema>.staging_ledger``, and counts all failures on its way. The counts are kept
    in ``<schema>.staging_rules``, whatever they are.
    """
    b = build_from(spark, base_dir)
    known = feeds.movement_categories(spark, base_dir).limit(MOST_TRANSACTION_TYPES + 1).collect()
    if len(known) > MOST_TRANSACTION_TYPES:
        raise ValueError(f"more than {MOST_TRANSACTION_TYPES} transaction types")
    types: dict[str, list[str]] = {}
    for row in known:
        types.setdefault(row.product_family, []).append(row.transaction_type)
    ledgers, totals = [], []
    for table, staged, failures in (
        ("stg_detail", b.staged_detail, gates.detail_failures()),
        ("stg_balances", b.staged_balances, gates.balances_failures()),
        ("stg_transactions", b.staged_transactions, gates.transaction_failures(types)),
    ):
        counted, total = gates.observed(staged, failures)
        ledgers.append(gates.failing_rows(counted, failures, table))
        totals.append(total)
    publish(ledgers[0].unionByName(ledgers[1]).unionByName(ledgers[2]), f"{schema}.staging_ledger")
    counts = gates.add_up(*[t.get for t in totals], gates.grain_failures(b.raw_positions, b.raw_transactions))
    rows = [(rule, gates.SEVERITY[rule], n) for rule, n in counts.items()]
    return publish(spark.createDataFrame(rows, "rule string, severity string, n_fail bigint").coalesce(1), f"{schema}.staging_rules")


def staging_warn_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger of staged rows failing warn rules: one row per (row, rule)."""
    b = build_from(spark, base_dir)
    keep = ["product_family", "institution_id", "snapshot_id", "investment_id", "ingested_at"]
    warn = lambda rules: [r for r in rules if r.severity == Q.WARN]
    return (
        Q.failing_rows(b.staged_detail, warn(Q.detail_rules()), keep).withColumn("table", F.lit("stg_detail"))
        .unionByName(
            Q.failing_rows(b.staged_balances, warn(Q.balances_rules()), keep).withColumn("table", F.lit("stg_balances"))
        )
        .unionByName(
            Q.failing_rows(b.staged_transactions, warn(Q.transaction_rules()), keep).withColumn(
                "table", F.lit("stg_transactions")
            )
        )
    )


def repaired_lots_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """What canonical lots must hold after repair, and how many of them don't."""
    lots = build_from(spark, base_dir).lots
    return Q.run_checks(lots, Q.canonical_lot_rules(), "canonical_lots")


CONTRACTS = {
    "fct_holdings": Q.Contract(
        "fct_holdings",
        M.FCT_HOLDINGS,
        ("snapshot_id", "account_id", "product_family", "holding_key"),
        (("product_family", Q.ACCEPTED_FAMILIES),),
    ),
    "dim_holding": Q.Contract(
        "dim_holding", M.DIM_HOLDING, ("product_family", "holding_key"), (("product_family", Q.ACCEPTED_FAMILIES),)
    ),
    "fct_movements": Q.Contract(
        "fct_movements",
        M.FCT_MOVEMENTS,
        ("product_family", "transaction_id"),
        (("product_family", Q.ACCEPTED_FAMILIES),),
        (("movement_type", ("ENTRADA", "SAIDA")),),
    ),
}


def contract_enforcement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each published table against its contract: exact schema, grain, not-null and accepted values."""
    b = build_from(spark, base_dir)
    tables = b.published()
    out = None
    for name, contract in CONTRACTS.items():
        r = Q.contract_checks(tables[name], contract)
        out = r if out is None else out.unionByName(r)
    return out


__all__ = [
    "envelope_not_null_check",
    "grain_uniqueness_check",
    "redelivery_ledger",
    "format_check",
    "placeholder_check",
    "date_order_check",
    "valuation_check",
    "accepted_values_check",
    "staging_quality_run",
    "staging_warn_ledger",
    "repaired_lots_check",
    "contract_enforcement",
]
