"""Feed audits: profiles, defect censuses and cross-feed reconciliations.

Each audit is a Spark job over every key of the feeds and returns a
DataFrame. Per-key state (a lot's history, a holding's ids, one event's
carriers) is bounded by what one customer holds; aggregates over hot keys such
as an institution or a security combine map-side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdwise.functions.columns import (
    CNPJ_PATTERN,
    EPOCH,
    ISIN_PATTERN,
    MEASURE,
    PLACEHOLDER_DATES,
    YEAR_ONE,
    effective_date,
    json_text,
    lower_family,
    normalize_indexer,
    null_blank,
    null_placeholder_date,
    parse_json,
    signed_quantity,
    strict_date,
    wall_clock,
)
from holdwise.operators import holdings as H
from holdwise.operators import quality as Q
from holdwise.operators.lots import ADMISSION_GROUP, NATURAL_KEY_PARTS
from holdwise.operators.movements import EVENT_FIELDS, event_key
from holdwise.operators.staging import BANK, CREDIT, FUNDS, TREASURY, VARIABLE
from holdwise.sources.workspace import run_dir

ENVELOPE_NULLABLE = list(Q.ENVELOPE_NOT_NULL)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- raw profiles


def feed_overview(raw_positions: DataFrame, raw_transactions: DataFrame) -> DataFrame:
    """Per feed: rows, sync and arrival ranges, distinct customers, connections, accounts, syncs, rows per sync.

    The largest sync comes from a per-sync count; it is merged with the other
    figures by a union and a second aggregate, so no join is needed.
    """
    parts = []
    for feed, raw in (("positions", raw_positions), ("transactions", raw_transactions)):
        main = raw.agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min(wall_clock("snapshot_created_at")).alias("first_sync"),
            F.max(wall_clock("snapshot_created_at")).alias("last_sync"),
            F.min(wall_clock("ingested_at")).alias("first_arrival"),
            F.max(wall_clock("ingested_at")).alias("last_arrival"),
            F.count_distinct("party_id").alias("n_parties"),
            F.count_distinct("connection_id").alias("n_connections"),
            F.count_distinct("account_id").alias("n_accounts"),
            F.count_distinct("snapshot_id").alias("n_snapshots"),
            F.lit(None).cast("bigint").alias("rows_per_snapshot_max"),
        )
        per_sync = (
            raw.groupBy("snapshot_id")
            .agg(F.count(F.lit(1)).alias("n"))
            .agg(F.max("n").alias("rows_per_snapshot_max"))
        )
        merged = main.unionByName(per_sync, allowMissingColumns=True).agg(
            *[F.max(c).alias(c) for c in main.columns]
        )
        parts.append(
            merged.select(
                F.lit(feed).alias("feed"),
                "n_rows",
                "first_sync",
                "last_sync",
                "first_arrival",
                "last_arrival",
                "n_parties",
                "n_connections",
                "n_accounts",
                "n_snapshots",
                (F.col("n_rows") / F.col("n_snapshots")).alias("rows_per_snapshot_avg"),
                "rows_per_snapshot_max",
            )
        )
    return _union(parts)


def institution_profile(raw_positions: DataFrame) -> DataFrame:
    """Per institution: records, customers, syncs, first and last sync, and its most frequent name."""
    names = raw_positions.groupBy("institution_id", "institution_name").agg(F.count(F.lit(1)).alias("n"))
    top_name = names.groupBy("institution_id").agg(
        F.min_by("institution_name", F.struct((-F.col("n")).alias("m"), F.col("institution_name"))).alias(
            "institution_name"
        )
    )
    stats = raw_positions.groupBy("institution_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("party_id").alias("n_parties"),
        F.count_distinct("snapshot_id").alias("n_syncs"),
        F.min(wall_clock("snapshot_created_at")).alias("first_sync"),
        F.max(wall_clock("snapshot_created_at")).alias("last_sync"),
    )
    return stats.join(top_name, "institution_id").select(
        "institution_id", "institution_name", "n_records", "n_parties", "n_syncs", "first_sync", "last_sync"
    )


def dependency_violations(df: DataFrame, lhs: str, rhs: str) -> DataFrame:
    """Values of ``lhs`` seen with more than one non-NULL ``rhs``: one row per (lhs, rhs) pair with its row count.

    ``n_values`` is the number of distinct ``rhs`` values of the ``lhs`` value;
    values are compared exactly.
    """
    pairs = df.where(F.col(rhs).isNotNull()).groupBy(lhs, rhs).agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy(lhs)
    return (
        pairs.withColumn("n_values", F.count(F.lit(1)).over(w))
        .where(F.col("n_values") > 1)
        .select(lhs, rhs, "n_rows", "n_values")
    )


def institution_name_conflicts(raw_positions: DataFrame, raw_transactions: DataFrame) -> DataFrame:
    """Institution ids seen with more than one exact name, one row per (id, name) with its row count."""
    both = raw_positions.select("institution_id", "institution_name").unionByName(
        raw_transactions.select("institution_id", "institution_name")
    )
    return dependency_violations(both, "institution_id", "institution_name").withColumnRenamed(
        "n_values", "n_names"
    )


def fanout_histogram(df: DataFrame, parent: str, child: str) -> DataFrame:
    """How many ``parent`` values have exactly n distinct ``child`` values."""
    per_parent = df.groupBy(parent).agg(F.count_distinct(child).alias(f"n_{child}s"))
    return per_parent.groupBy(f"n_{child}s").agg(F.count(F.lit(1)).alias(f"n_{parent}s"))


def accounts_per_party_histogram(raw_positions: DataFrame) -> DataFrame:
    """How many customers have exactly n accounts."""
    return fanout_histogram(raw_positions, "party_id", "account_id").select(
        F.col("n_account_ids").alias("n_accounts"), F.col("n_party_ids").alias("n_parties")
    )


def _lag_minutes(raw: DataFrame) -> DataFrame:
    i = wall_clock("ingested_at")
    c = wall_clock("snapshot_created_at")
    # difference of wall-clock values, independent of the session time zone
    lag = F.timestamp_diff("MICROSECOND", c, i) / F.lit(60_000_000.0)
    return raw.select("institution_id", lag.alias("lag_minutes")).where(F.col("lag_minutes").isNotNull())


PERCENTILES = (0.5, 0.95)


def exact_percentiles(df: DataFrame, key: str, value: str, probs=PERCENTILES) -> DataFrame:
    """Exact continuous percentiles per key, the same way for groups of any size.

    Equal values are counted first. The counts are dealt out by ranges of (key,
    value), so a key's values may span many tasks; each range then needs only the
    total of those before it to rank its own. Linear interpolation at position
    p x (n - 1), as ``percentile_cont``. Returns (key, _p, _q).
    """
    spark = df.sparkSession
    location = f"{run_dir(spark, 'percentiles')}/counts"
    counted = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_c")).repartitionByRange(key, value)
    counted.withColumn("_part", F.spark_partition_id()).write.parquet(location)
    counted = spark.read.parquet(location)
    parts = Window.partitionBy(key).orderBy("_part")
    totals = counted.groupBy(key, "_part").agg(F.sum("_c").alias("_s")).select(
        key,
        "_part",
        (F.sum("_s").over(parts) - F.col("_s")).alias("_before"),
        F.sum("_s").over(Window.partitionBy(key)).alias("_n"),
    )
    within = Window.partitionBy(key, "_part").orderBy(value)
    end = F.col("_before") + F.sum("_c").over(within)
    ranked = counted.join(totals, [key, "_part"]).withColumn("_end", end).withColumn("_first", F.col("_end") - F.col("_c"))
    targets = F.explode(F.array(*[F.lit(p) for p in probs])).alias("_p")
    t = ranked.select(key, value, "_first", "_end", "_n", targets).withColumn("_pos", F.col("_p") * (F.col("_n") - 1))
    base = F.floor("_pos")
    after = F.least(base + 1, F.col("_n") - 1)

    def holds(rank: Column) -> Column:
        return (F.col("_first") <= rank) & (rank < F.col("_end"))

    low, high = (F.max(F.when(holds(rank), F.col(value))) for rank in (base, after))
    return t.where(holds(base) | holds(after)).groupBy(key, "_p").agg(
        (low + F.max(F.col("_pos") - base) * (high - low)).alias("_q")
    )


def ingest_lag_percentiles(raw_positions: DataFrame) -> DataFrame:
    """Exact median and 95th percentile of minutes from sync start to arrival, per institution."""
    lags = _lag_minutes(raw_positions)
    q = exact_percentiles(lags, "institution_id", "lag_minutes")
    wide = q.groupBy("institution_id").agg(
        F.max(F.when(F.col("_p") == 0.5, F.col("_q"))).alias("p50_minutes"),
        F.max(F.when(F.col("_p") == 0.95, F.col("_q"))).alias("p95_minutes"),
    )
    counts = lags.groupBy("institution_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.join(wide, "institution_id", "left").select(
        "institution_id", "n_rows", "p50_minutes", "p95_minutes"
    )


def ingest_lag_percentiles_approx(raw_positions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles from a mergeable sketch: rank error at most n / accuracy."""
    lags = _lag_minutes(raw_positions)
    return lags.groupBy("institution_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx("lag_minutes", list(PERCENTILES), accuracy).alias("_q"),
    ).select("institution_id", "n_rows", F.col("_q")[0].alias("p50_minutes"), F.col("_q")[1].alias("p95_minutes"))


def payload_census(raw_positions: DataFrame, staged_transactions: DataFrame) -> DataFrame:
    """Deliveries by family and payload kind, and by family, endpoint and transaction type."""
    pos = raw_positions.select(
        F.lit("positions").alias("feed"),
        lower_family().alias("product_family"),
        F.col("payload_kind").alias("kind"),
        F.lit(None).cast("string").alias("transaction_type"),
    )
    txn = staged_transactions.select(
        F.lit("transactions").alias("feed"),
        "product_family",
        F.col("payload_source").alias("kind"),
        "transaction_type",
    )
    return pos.unionByName(txn).groupBy("feed", "product_family", "kind", "transaction_type").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def pairing_census(raw_positions: DataFrame) -> DataFrame:
    """How many lots arrived with m balances rows and n detail rows."""
    per_lot = raw_positions.groupBy("snapshot_id", "investment_id").agg(
        F.max(lower_family()).alias("product_family"),
        F.count_if(F.col("payload_kind") == "balances").alias("n_balances"),
        F.count_if(F.col("payload_kind") == "detail").alias("n_detail"),
    )
    return per_lot.groupBy("product_family", "n_balances", "n_detail").agg(F.count(F.lit(1)).alias("n_lots"))


def decimal_tail_census(staged_detail: DataFrame) -> DataFrame:
    """Delivered issuer and debtor tax ids carrying a dot, per family."""
    specs = [("issuer_cnpj", (BANK, CREDIT, VARIABLE)), ("debtor_cnpj", (CREDIT,))]
    parts = []
    for col, fams in specs:
        parts.append(
            staged_detail.where(F.col("product_family").isin(*fams))
            .groupBy("product_family")
            .agg(
                F.count(col).alias("n_rows"),
                F.count_if(F.col(col).contains(".")).alias("n_with_dot"),
            )
            .select("product_family", F.lit(col).alias("column"), "n_rows", "n_with_dot")
        )
    return _union(parts)


# ---------------------------------------------------------------- staged-row defects


def envelope_integrity(detail: DataFrame, balances: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per staged shape and family: rows, rows with a NULL envelope value, surplus rows on the grain."""
    any_null = F.lit(False)
    for c in ENVELOPE_NULLABLE:
        any_null = any_null | F.col(c).isNull()
    parts = []
    for shape, df, grain in (
        ("detail", detail, ["snapshot_id", "investment_id", "ingested_at"]),
        ("balances", balances, ["snapshot_id", "investment_id", "ingested_at"]),
        ("transactions", transactions, ["snapshot_id", "payload_source", "investment_id", "transaction_id"]),
    ):
        parts.append(
            df.groupBy("product_family")
            .agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count_if(any_null).alias("n_null_envelope"),
                F.count_distinct(F.struct(*grain)).alias("_n_grain"),
            )
            .select(
                F.lit(shape).alias("shape"),
                "product_family",
                "n_rows",
                "n_null_envelope",
                (F.col("n_rows") - F.col("_n_grain")).alias("surplus_rows"),
            )
        )
    return _union(parts)


# Required detail fields per family, as JSON paths under data.
NULL_PROFILE_FIELDS = {
    BANK: (
        "issuerInstitutionCnpjNumber", "investmentType", "remuneration.indexer", "issueUnitPrice.amount",
        "issueUnitPrice.currency", "dueDate", "issueDate", "purchaseDate", "gracePeriodDate",
    ),
    CREDIT: (
        "investmentType", "taxExemptProduct", "remuneration.indexer", "issueUnitPrice.amount",
        "issueUnitPrice.currency", "issueDate", "dueDate", "voucherPaymentIndicator", "purchaseDate",
    ),
    FUNDS: ("name", "cnpjNumber"),
    TREASURY: (
        "isinCode", "productName", "remuneration.indexer", "remuneration.ratePeriodicity",
        "remuneration.calculation", "dueDate", "purchaseDate", "voucherPaymentIndicator",
    ),
    VARIABLE: ("isinCode", "ticker"),
}
DATE_FIELDS = {"dueDate", "issueDate", "purchaseDate", "gracePeriodDate"}
AMOUNT_FIELDS = {"issueUnitPrice.amount"}


def _empty(v: Column, field: str) -> Column:
    text = json_text(v, "$.data." + field)
    if field in DATE_FIELDS:
        return strict_date(text).isNull()
    if field in AMOUNT_FIELDS:
        return text.try_cast("decimal(25,10)").isNull()
    return text.isNull() | (F.trim(text) == "")


def null_profile(raw_positions: DataFrame) -> DataFrame:
    """Empty count and share of each required detail field per family, over valid detail payloads."""
    d = raw_positions.where(F.col("payload_kind") == "detail").select(
        lower_family().alias("product_family"), parse_json("payload_json").alias("_v")
    ).where(F.col("_v").isNotNull())
    v = F.col("_v")
    expr = None
    for fam, fields in NULL_PROFILE_FIELDS.items():
        arr = F.array(*[F.struct(F.lit(f).alias("field"), _empty(v, f).alias("empty")) for f in fields])
        cond = F.col("product_family") == fam
        expr = F.when(cond, arr) if expr is None else expr.when(cond, arr)
    items = d.select("product_family", F.explode(expr).alias("i"))
    return items.groupBy("product_family", "i.field").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("i.empty")).alias("n_empty")
    ).withColumn("pct_empty", F.lit(100.0) * F.col("n_empty") / F.col("n_rows"))


TOP_BAD_FIELDS = (
    ("issuer_cnpj", "issuerInstitutionCnpjNumber", "cnpj"),
    ("debtor_cnpj", "debtorCnpjNumber", "cnpj"),
    ("fund_cnpj", "cnpjNumber", "cnpj"),
    ("isin_code", "isinCode", "isin"),
    ("issueDate", "issueDate", "date"),
    ("dueDate", "dueDate", "date"),
    ("purchaseDate", "purchaseDate", "date"),
)


def _malformed(text: Column, kind: str) -> Column:
    if kind == "cnpj":
        return ~text.rlike(CNPJ_PATTERN)
    if kind == "isin":
        return ~text.rlike(ISIN_PATTERN)
    return strict_date(text).isNull() | (text == YEAR_ONE)


def top_bad_values(raw_positions: DataFrame, k: int = 3) -> DataFrame:
    """The k commonest malformed values of each identity and date field per family."""
    d = raw_positions.where(F.col("payload_kind") == "detail").select(
        lower_family().alias("product_family"), parse_json("payload_json").alias("_v")
    ).where(F.col("_v").isNotNull())
    v = F.col("_v")
    items = F.array(
        *[
            F.when(
                json_text(v, "$.data." + path).isNotNull() & _malformed(json_text(v, "$.data." + path), kind),
                F.struct(F.lit(name).alias("field"), json_text(v, "$.data." + path).alias("value")),
            )
            for name, path, kind in TOP_BAD_FIELDS
        ]
    )
    bad = d.select("product_family", F.explode(F.filter(items, lambda x: x.isNotNull())).alias("b"))
    counted = bad.groupBy("product_family", "b.field", "b.value").agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy("product_family", "field").orderBy(F.col("n_rows").desc(), F.col("value").asc())
    return (
        counted.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("product_family", "field", "rank", "value", "n_rows")
    )


def enum_violations(staged_detail: DataFrame, staged_transactions: DataFrame) -> DataFrame:
    """Each out-of-enum value of each enum column and family, with its count."""
    detail = Q.values_outside(staged_detail, Q.DETAIL_ENUMS).withColumn("table", F.lit("detail"))
    movements = Q.values_outside(staged_transactions, Q.TRANSACTION_ENUMS).withColumn("table", F.lit("transactions"))
    return detail.unionByName(movements).select("table", "product_family", "column", "value", "n_rows")


DATE_RULE_FAMILIES = [BANK] * 3 + [CREDIT] * 3 + [TREASURY]


def contradiction_census(staged_detail: DataFrame) -> DataFrame:
    """Violations of the seven date-order rules per family, zeros included."""
    rules = Q.date_order_rules()
    counted = staged_detail.agg(*[F.count_if(Q.failed(r)).alias(f"_f{i}") for i, r in enumerate(rules)])
    rows = F.array(
        *[
            F.struct(F.lit(fam).alias("product_family"), F.lit(r.name).alias("rule"), F.col(f"_f{i}").alias("n"))
            for i, (r, fam) in enumerate(zip(rules, DATE_RULE_FAMILIES))
        ]
    )
    return counted.select(F.inline(rows))


def defects_by_institution(
    staged_detail: DataFrame, staged_balances: DataFrame, staged_transactions: DataFrame
) -> DataFrame:
    """Failing staged rows per rule and institution, and how many institutions share each rule."""
    cnpj_fail = F.lit(False)
    for c in ("issuer_cnpj", "debtor_cnpj", "fund_cnpj"):
        cnpj_fail = cnpj_fail | F.coalesce(~F.col(c).rlike(CNPJ_PATTERN), F.lit(False))
    detail_rules = [
        Q.Rule("cnpj_format", Q.WARN, cnpj_fail),
        Q.Rule("isin_format", Q.WARN, ~F.col("isin_code").rlike(ISIN_PATTERN)),
        Q.Rule(
            "purchase_date_year_one",
            Q.WARN,
            F.col("purchase_date") == F.lit(YEAR_ONE).cast("date"),
            F.col("product_family").isin(BANK, CREDIT, TREASURY),
        ),
    ] + Q.date_order_rules()
    txn_rules = [Q.Rule("movement_date_epoch", Q.WARN, F.col("transaction_date") == F.lit(EPOCH).cast("date"))]
    ledger = _union(
        [
            Q.failing_rows(staged_detail, detail_rules, ["institution_id"]),
            Q.failing_rows(staged_balances, Q.valuation_rules(), ["institution_id"]),
            Q.failing_rows(staged_transactions, txn_rules, ["institution_id"]),
        ]
    )
    per = ledger.groupBy("rule", "institution_id").agg(F.count(F.lit(1)).alias("n_fail"))
    w = Window.partitionBy("rule")
    return per.withColumn("n_institutions", F.count(F.lit(1)).over(w))


# ---------------------------------------------------------------- keys and duplicates


def key_gates(lots: DataFrame) -> DataFrame:
    """Lots whose key has a NULL part, and ids whose key changes across syncs, per family (zeros kept)."""
    valid = lots.where(F.col("has_detail") & F.col("detail_valid"))
    null_part = valid.groupBy("product_family").agg(
        F.count_if(F.col("natural_key").isNull()).alias("null_part")
    )
    per_id = valid.groupBy("product_family", "investment_id").agg(
        F.count_distinct("natural_key").alias("_k")
    )
    changes = per_id.groupBy("product_family").agg(F.count_if(F.col("_k") > 1).alias("key_changes"))
    both = null_part.join(changes, "product_family", "full").select(
        "product_family",
        F.coalesce("null_part", F.lit(0)).alias("null_part"),
        F.coalesce("key_changes", F.lit(0)).alias("key_changes"),
    )
    return both.select(
        "product_family",
        F.inline(
            F.array(
                F.struct(F.lit("null_part").alias("gate"), F.col("null_part").cast("bigint").alias("n")),
                F.struct(F.lit("key_changes").alias("gate"), F.col("key_changes").cast("bigint").alias("n")),
            )
        ),
    )


def falsify_key(staged_detail: DataFrame, lots: DataFrame) -> DataFrame:
    """Attempts to falsify each family's key: blank key parts delivered, and keys covering two real ISINs in one account."""
    def blank(family: str, parts: tuple[str, ...]) -> Column:
        texts = [F.coalesce(F.trim(F.col(p)) == "", F.lit(False)) for p in parts if p not in ("issue_date", "due_date")]
        return (F.col("product_family") == family) & reduce(Column.__or__, texts)

    counted = staged_detail.agg(*[F.count_if(blank(*item)).alias(item[0]) for item in NATURAL_KEY_PARTS.items()])
    per_family = [F.struct(F.lit(f).alias("product_family"), F.lit("blank_key_part").alias("check"), F.col(f).alias("n")) for f in NATURAL_KEY_PARTS]
    blank_parts = counted.select(F.inline(F.array(*per_family)))
    keyed = lots.where(F.col("natural_key").isNotNull() & F.col("isin_code").isNotNull())
    per_key = keyed.groupBy("product_family", "account_id", "natural_key").agg(
        F.count_distinct("isin_code").alias("_isins")
    )
    two = per_key.groupBy("product_family").agg(F.count_if(F.col("_isins") > 1).alias("n")).select(
        "product_family", F.lit("key_covers_two_isins").alias("check"), "n"
    )
    return blank_parts.unionByName(two)


def duplicate_class(groups: DataFrame) -> DataFrame:
    return groups.withColumn(
        "class",
        F.when(~F.col("quantities_agree"), "partition")
        .when(F.col("gross_agree"), "hard_dup")
        .otherwise("conflict"),
    )


GROUP = ["product_family", "snapshot_id", "account_id", "natural_key"]


def _group_members(lots: DataFrame, groups: DataFrame) -> DataFrame:
    return lots.join(groups.select(*GROUP, "class"), GROUP)


def duplicate_census(lots: DataFrame, groups: DataFrame) -> DataFrame:
    """Duplicate groups classed partition, hard_dup or conflict, counted by family and institution."""
    g = duplicate_class(groups)
    members = _group_members(lots, g)
    per_group = members.groupBy(*GROUP, "class").agg(
        F.min("institution_id").alias("institution_id"),
        F.bool_or(F.col("gross_amount") == 0).alias("_zero"),
    )
    return per_group.groupBy("product_family", "institution_id", "class").agg(
        F.count(F.lit(1)).alias("n_groups"),
        F.count_if(F.coalesce(F.col("_zero"), F.lit(False))).alias("n_with_zero_lot"),
    )


GROUP_DIFF_COLUMNS = (
    "quantity",
    "unit_price",
    "gross_amount",
    "net_amount",
    "income_tax",
    "transaction_tax",
    "currency",
    "reference_date",
)


def group_diff(lots: DataFrame, groups: DataFrame) -> DataFrame:
    """Balance columns on which a duplicate group's members disagree (NULL counts as a value)."""
    members = lots.join(groups.select(*GROUP), GROUP)
    items = F.array(
        *[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in GROUP_DIFF_COLUMNS]
    )
    long = members.select(*GROUP, F.explode(items).alias("i"))
    per = long.groupBy(*GROUP, "i.column").agg(
        (F.count_distinct("i.value") + F.when(F.count_if(F.col("i.value").isNull()) > 0, 1).otherwise(0)).alias(
            "n_distinct"
        )
    )
    return per.where(F.col("n_distinct") > 1).select(*GROUP, "column", F.col("n_distinct").cast("bigint"))


def conflict_history(lots: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of conflict groups: zero or nonzero, first-seen, frozen or moving, and whether the group is a pair."""
    conflicts = duplicate_class(groups).where(F.col("class") == "conflict")
    w = Window.partitionBy("product_family", "investment_id").orderBy("snapshot_created_at", "snapshot_id")
    hist = lots.withColumn("_prev_gross", F.lag("gross_amount").over(w)).withColumn(
        "_seq", F.row_number().over(w)
    )
    members = hist.join(conflicts.select(*GROUP, "n_lots", "n_positive_gross"), GROUP)
    return members.select(
        *GROUP,
        "investment_id",
        "gross_amount",
        F.when(F.coalesce(F.col("gross_amount"), F.lit(0)) == 0, "zero").otherwise("nonzero").alias("value"),
        F.when(F.col("_seq") == 1, "first_seen")
        .when(F.col("gross_amount").eqNullSafe(F.col("_prev_gross")), "frozen")
        .otherwise("moving")
        .alias("history"),
        ((F.col("n_lots") == 2) & (F.col("n_positive_gross") == 1)).alias("pair_shape"),
    )


def movement_carriers(keyed_txns: DataFrame, staged_transactions: DataFrame) -> DataFrame:
    """For each distinct movement event: the ids that carried it, its canonical rows and its deliveries."""
    ev = keyed_txns.withColumn(
        "event_id",
        F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in EVENT_FIELDS]),
    ).withColumn("_event", event_key())
    deliveries = (
        staged_transactions.where(F.col("payload_valid") & F.col("transaction_id").isNotNull())
        .groupBy("product_family", "transaction_id")
        .agg(F.count(F.lit(1)).alias("_d"))
    )
    j = ev.join(deliveries, ["product_family", "transaction_id"], "left")
    return j.groupBy("_event").agg(
        F.first("event_id").alias("event_id"),
        F.sort_array(F.collect_set("investment_id")).alias("carriers"),
        F.count_distinct("investment_id").alias("n_ids"),
        F.count(F.lit(1)).alias("n_transactions"),
        F.coalesce(F.sum("_d"), F.lit(0)).alias("n_deliveries"),
    ).drop("_event")


def conflict_witness(lots: DataFrame, groups: DataFrame, txns: DataFrame) -> DataFrame:
    """For each two-member conflicting pair of ids: the dead one, valued zero in most of its syncs, a shared first movement, and the last mover."""
    pair = ["product_family", "account_id", "natural_key", "id_a", "id_b"]
    pairs = duplicate_class(groups).where((F.col("class") == "conflict") & (F.col("n_lots") == 2)).select(
        *GROUP, F.array_min("investment_ids").alias("id_a"), F.array_max("investment_ids").alias("id_b")
    ).groupBy(*pair).agg(F.count_distinct("snapshot_id").alias("n_syncs"))
    zero_share = lots.groupBy("product_family", "investment_id").agg(
        F.avg(F.when(F.coalesce(F.col("gross_amount"), F.lit(0)) == 0, 1.0).otherwise(0.0)).alias("_zero_share")
    )
    first_mov = txns.groupBy("product_family", "investment_id").agg(
        F.min(F.struct(effective_date("transaction_date", "movement_type").alias("d"), "transaction_id", "quantity", "gross_amount")).alias("_first"),
        F.max(effective_date("transaction_date", "movement_type")).alias("_last"),
    )
    side = zero_share.join(first_mov, ["product_family", "investment_id"], "left")
    a = side.select(
        "product_family",
        F.col("investment_id").alias("id_a"),
        F.col("_zero_share").alias("za"),
        F.col("_first").alias("fa"),
        F.col("_last").alias("la"),
    )
    b = side.select(
        "product_family",
        F.col("investment_id").alias("id_b"),
        F.col("_zero_share").alias("zb"),
        F.col("_first").alias("fb"),
        F.col("_last").alias("lb"),
    )
    j = pairs.join(a, ["product_family", "id_a"], "left").join(b, ["product_family", "id_b"], "left")
    return j.select(
        *pair,
        "n_syncs",
        F.when((F.col("za") > 0.5) & (F.col("za") > F.col("zb")), F.col("id_a"))
        .when((F.col("zb") > 0.5) & (F.col("zb") > F.col("za")), F.col("id_b"))
        .alias("dead_id"),
        F.coalesce(
            (F.col("fa.d") == F.col("fb.d"))
            & F.col("fa.quantity").eqNullSafe(F.col("fb.quantity"))
            & F.col("fa.gross_amount").eqNullSafe(F.col("fb.gross_amount")),
            F.lit(False),
        ).alias("shared_first_movement"),
        F.when(F.col("la") > F.col("lb"), F.col("id_a"))
        .when(F.col("lb") > F.col("la"), F.col("id_b"))
        .alias("last_mover"),
    )


def id_handoffs(lots: DataFrame) -> DataFrame:
    """Lifespans of each holding's ids: retired, late-born and overlapping."""
    keyed = lots.where(F.col("natural_key").isNotNull())
    hold = ["product_family", "account_id", "natural_key"]
    wh = Window.partitionBy(*hold)
    ws = Window.partitionBy(*hold, "snapshot_id")
    k = keyed.withColumns(
        {
            "_n_ids": F.size(F.collect_set("investment_id").over(wh)),
            "_h_first": F.min("snapshot_created_at").over(wh),
            "_h_last": F.max("snapshot_created_at").over(wh),
            "_in_sync": F.count(F.lit(1)).over(ws),
        }
    ).where(F.col("_n_ids") > 1)
    per = k.groupBy(*hold, "investment_id").agg(
        F.min("snapshot_created_at").alias("first_seen"),
        F.max("snapshot_created_at").alias("last_seen"),
        F.first("_h_first").alias("_h_first"),
        F.first("_h_last").alias("_h_last"),
        F.bool_or(F.col("_in_sync") > 1).alias("overlaps"),
    )
    return per.select(
        *hold,
        "investment_id",
        "first_seen",
        "last_seen",
        (F.col("last_seen") < F.col("_h_last")).alias("retired"),
        (F.col("first_seen") > F.col("_h_first")).alias("late_born"),
        "overlaps",
    )


def key_timeline(lots: DataFrame) -> DataFrame:
    """Every lot of every holding in every sync, numbered by the holding's syncs."""
    w = Window.partitionBy("account_id", "product_family", "holding_key").orderBy(
        "snapshot_created_at", "snapshot_id"
    )
    return lots.select(
        "account_id",
        "product_family",
        "holding_key",
        F.dense_rank().over(w).cast("int").alias("seq"),
        "snapshot_id",
        "snapshot_created_at",
        "investment_id",
        "admission",
        "quantity",
        "gross_amount",
    )


def multi_id_keys(lots: DataFrame, k: int = 20) -> DataFrame:
    """Top natural keys held by several ids, within one sync and across an account's syncs."""
    keyed = lots.where(F.col("natural_key").isNotNull())
    parts = []
    for scope, grain in (
        ("sync", ["product_family", "account_id", "snapshot_id", "natural_key"]),
        ("account", ["product_family", "account_id", "natural_key"]),
    ):
        g = keyed.groupBy(*grain).agg(
            F.count_distinct("investment_id").alias("n_ids"),
            F.sort_array(F.collect_set("investment_id")).alias("investment_ids"),
        ).where(F.col("n_ids") > 1)
        if "snapshot_id" not in grain:
            g = g.withColumn("snapshot_id", F.lit(None).cast("string"))
        w = Window.partitionBy(F.lit(scope)).orderBy(
            F.col("n_ids").desc(), "product_family", "account_id", "snapshot_id", "natural_key"
        )
        top = g.orderBy(
            F.col("n_ids").desc(),
            F.col("product_family").asc(),
            F.col("account_id").asc(),
            F.col("snapshot_id").asc(),
            F.col("natural_key").asc(),
        ).limit(k)
        parts.append(
            top.select(
                F.lit(scope).alias("scope"),
                F.row_number().over(w).cast("int").alias("rank"),
                "product_family",
                "account_id",
                "snapshot_id",
                "natural_key",
                "n_ids",
                "investment_ids",
            )
        )
    return _union(parts)


def zero_flaps(lots: DataFrame, holding_rows: DataFrame) -> DataFrame:
    """Gross at zero for one sync between two positive syncs with quantity unchanged, per lot and per holding."""
    def flaps(df, grain, series_cols, key):
        w = Window.partitionBy(*series_cols).orderBy("snapshot_created_at", "snapshot_id")
        t = df.select(
            key.alias("series_key"),
            "snapshot_id",
            F.col("quantity").cast(MEASURE).alias("quantity"),
            F.col("gross_amount").cast(MEASURE).alias("gross_amount"),
            F.lag("gross_amount").over(w).cast(MEASURE).alias("prev_gross"),
            F.lead("gross_amount").over(w).cast(MEASURE).alias("next_gross"),
            F.lag("quantity").over(w).alias("_pq"),
            F.lead("quantity").over(w).alias("_nq"),
        )
        return t.where(
            (F.col("gross_amount") == 0)
            & (F.col("prev_gross") > 0)
            & (F.col("next_gross") > 0)
            & (F.col("quantity") == F.col("_pq"))
            & (F.col("quantity") == F.col("_nq"))
        ).select(F.lit(grain).alias("grain"), "series_key", "snapshot_id", "quantity", "prev_gross", "next_gross")

    lot = flaps(lots.where(F.col("has_balances")), "lot", ["investment_id"], F.col("investment_id"))
    holding = flaps(
        holding_rows,
        "holding",
        H.HOLDING_SERIES,
        F.concat_ws("|", "account_id", "product_family", "holding_key"),
    )
    return lot.unionByName(holding)


# ---------------------------------------------------------------- movements against balances


def receipt_deliveries(staged_with_json: DataFrame) -> DataFrame:
    """Per movement: deliveries, syncs, endpoints and distinct JSON texts among its copies."""
    valid = staged_with_json.where(F.col("payload_valid") & F.col("transaction_id").isNotNull())
    return valid.groupBy("product_family", "transaction_id").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.count_distinct("snapshot_id").alias("n_snapshots"),
        F.count_distinct("payload_source").alias("n_sources"),
        F.count_distinct("transaction_json").alias("n_json_variants"),
    )


def running_ledger(txns: DataFrame) -> DataFrame:
    """Running quantity of each id after each canonical movement, by effective date then transaction id."""
    w = Window.partitionBy("product_family", "investment_id").orderBy("effective_date", "transaction_id")
    t = txns.select(
        "product_family",
        "investment_id",
        "transaction_id",
        effective_date("transaction_date", "movement_type").alias("effective_date"),
        signed_quantity("quantity", "movement_type").alias("signed_quantity"),
    )
    return t.select(
        "product_family",
        "investment_id",
        F.row_number().over(w).cast("int").alias("seq"),
        "transaction_id",
        "effective_date",
        "signed_quantity",
        F.sum("signed_quantity").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast(MEASURE).alias(
            "running_quantity"
        ),
    )


def frozen_fields(lots: DataFrame) -> DataFrame:
    """Per id: syncs seen, and whether its reported quantity or unit price ever changes."""
    b = lots.where(F.col("has_balances"))
    return b.groupBy("product_family", "investment_id").agg(
        F.count_distinct("snapshot_id").alias("n_syncs"),
        (F.count_distinct("quantity") > 1).alias("quantity_changes"),
        (F.count_distinct("unit_price") > 1).alias("price_changes"),
    )


def latest_reported(lots: DataFrame) -> DataFrame:
    """Each id's reported quantity in its greatest (snapshot_created_at, snapshot_id)."""
    b = lots.where(F.col("has_balances"))
    return b.groupBy("product_family", "investment_id").agg(
        F.max(F.struct("snapshot_created_at", "snapshot_id", "quantity"))["quantity"].alias("reported")
    )


def first_receipt_match(lots: DataFrame, txns: DataFrame) -> DataFrame:
    """Per family: ids whose latest balance equals their first receipt, and those with later receipts."""
    with_q = txns.where(F.col("quantity").isNotNull()).select(
        "product_family",
        "investment_id",
        F.struct(
            effective_date("transaction_date", "movement_type").alias("d"), "transaction_id", "quantity"
        ).alias("_m"),
    )
    firsts = with_q.groupBy("product_family", "investment_id").agg(
        F.min("_m")["quantity"].alias("first_quantity"), F.count(F.lit(1)).alias("_n")
    )
    j = latest_reported(lots).join(firsts, ["product_family", "investment_id"])
    match = F.coalesce(F.abs(F.col("reported") - F.col("first_quantity")) <= F.lit(1e-9), F.lit(False))
    return j.groupBy("product_family").agg(
        F.count(F.lit(1)).alias("n_ids"),
        F.count_if(match).alias("n_match"),
        F.count_if(match & (F.col("_n") > 1)).alias("n_match_with_later"),
    )


def replay_verdicts(lots: DataFrame, txns: DataFrame) -> DataFrame:
    """Per id: its own movements replayed against its latest reported quantity."""
    keys = ["product_family", "investment_id"]
    replay = H.replay_quantity(txns, keys)
    j = latest_reported(lots).join(replay, keys, "left")
    n = F.coalesce(F.col("n_qty_receipts"), F.lit(0))
    incomplete = (n == 0) | (F.col("min_running_total") < F.lit(-0.001))
    stale = F.col("reported").isNull() | (F.abs(F.col("reported") - F.col("quantity_derived")) >= F.lit(0.001))
    return j.select(
        *keys,
        F.col("reported").cast("decimal(25,10)").alias("reported"),
        F.col("quantity_derived").cast(MEASURE).alias("derived"),
        F.when(incomplete, "incomplete").when(stale, "stale").otherwise("verified").alias("verdict"),
        F.when(n == 0, "none").when(n == 1, "one").otherwise("many").alias("receipts"),
    )


def ordering_sensitivity(txns: DataFrame) -> DataFrame:
    """Lots whose replay ends negative, dips at face-value dates, or dips even under the most favourable same-day order."""
    keys = ["product_family", "investment_id"]
    face_date = F.coalesce("staged_transaction_date", F.lit(EPOCH).cast("date"))
    t = txns.select(*keys, "transaction_id", face_date.alias("_face"), signed_quantity("quantity", "movement_type").alias("_s"))
    w = Window.partitionBy(*keys).orderBy("_face", "transaction_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    face = t.withColumn("_run", F.sum("_s").over(w)).groupBy(*keys).agg(
        F.sum("_s").alias("final"), F.min("_run").alias("min_face")
    )
    best = H.replay_quantity(txns, keys).select(*keys, F.col("min_running_total").alias("min_best"))
    j = face.join(best, keys, "left")
    out = j.select(
        *keys,
        (F.col("final") < F.lit(-0.001)).alias("ends_negative"),
        (F.col("min_face") < F.lit(-0.001)).alias("dips_at_face_dates"),
        (F.col("min_best") < F.lit(-0.001)).alias("dips_under_best_order"),
        F.col("final").cast(MEASURE).alias("final_quantity"),
    )
    return out.where(F.col("ends_negative") | F.col("dips_at_face_dates") | F.col("dips_under_best_order"))


def _lost(txns: DataFrame) -> Column:
    return F.coalesce(F.col("staged_transaction_date").isin(*[F.lit(d).cast("date") for d in PLACEHOLDER_DATES]), F.lit(False))


def lost_date_census(lots: DataFrame, txns: DataFrame) -> DataFrame:
    """Per family: movements whose date was a placeholder, and those equal to the id's reported quantity."""
    t = txns.withColumn("_lost", _lost(txns)).join(
        latest_reported(lots), ["product_family", "investment_id"], "left"
    )
    equal = F.coalesce(F.abs(F.col("quantity") - F.col("reported")) <= F.lit(1e-9), F.lit(False))
    return t.groupBy("product_family").agg(
        F.count(F.lit(1)).alias("n_movements"),
        F.count_if(F.col("_lost")).alias("n_lost"),
        F.count_if(F.col("_lost") & equal).alias("n_lost_equal_balance"),
    )


def recoverable_dates(staged_detail: DataFrame, txns: DataFrame) -> DataFrame:
    """Lost-date ids with a usable purchase date from which the movement date could be restored."""
    lost = txns.where(_lost(txns)).groupBy("product_family", "investment_id").agg(
        F.count(F.lit(1)).alias("n_lost")
    )
    repaired = null_placeholder_date("purchase_date")
    with_date = F.when(F.col("product_family").isin(BANK, CREDIT, TREASURY), repaired)
    pd = staged_detail.select(
        "product_family", "investment_id", with_date.alias("_pd"), "snapshot_created_at", "snapshot_id", "ingested_at"
    ).groupBy("product_family", "investment_id").agg(
        F.max_by(
            "_pd",
            F.when(F.col("_pd").isNotNull(), F.struct("snapshot_created_at", "snapshot_id", "ingested_at")),
        ).alias("purchase_date")
    )
    j = lost.join(pd, ["product_family", "investment_id"], "left")
    return j.select(
        "product_family", "investment_id", "n_lost", "purchase_date", F.col("purchase_date").isNotNull().alias("recoverable")
    )


def zero_value_recovery(lots: DataFrame) -> DataFrame:
    """Lot rows at zero gross with a positive quantity, and whether a later sync shows value again."""
    b = lots.where(F.col("has_balances"))
    w = Window.partitionBy("product_family", "investment_id")
    t = b.withColumn("_last_pos", F.max(F.when(F.col("gross_amount") > 0, F.col("snapshot_created_at"))).over(w))
    z = t.where((F.col("gross_amount") == 0) & (F.col("quantity") > 0))
    later = F.col("_last_pos") > F.col("snapshot_created_at")
    return z.select(
        "product_family",
        "investment_id",
        "snapshot_id",
        "snapshot_created_at",
        "quantity",
        F.coalesce(later, F.lit(False)).alias("recovered"),
        F.when(later, F.col("_last_pos")).alias("last_positive_sync"),
    )


def arithmetic_audit(lots: DataFrame, tolerance: float = 0.0002) -> DataFrame:
    """Pass or fail of each lot's gross against quantity times unit price, relative tolerance 0.02 percent."""
    b = lots.where(F.col("has_balances"))
    expected = F.col("quantity").cast("double") * F.col("unit_price")
    gross = F.col("gross_amount").cast("double")
    status = (
        F.when(gross.isNull() | F.col("quantity").isNull() | F.col("unit_price").isNull(), "unknown")
        .when(F.abs(gross - expected) <= F.lit(tolerance) * F.abs(gross), "pass")
        .otherwise("fail")
    )
    return b.select("snapshot_id", "investment_id", "product_family", expected.alias("expected"), status.alias("status"))


# ---------------------------------------------------------------- descriptive and cross-feed


def indexer_majority_vote(lots: DataFrame) -> DataFrame:
    """Holdings whose admitted lots report several indexers: the majority value and its share."""
    a = lots.where((F.col("admission") == "admit") & F.col("product_family").isin(BANK, CREDIT, TREASURY))
    ix = normalize_indexer(null_blank("indexer"))
    a = a.select("product_family", "holding_key", ix.alias("ix")).where(F.col("ix").isNotNull())
    per = a.groupBy("product_family", "holding_key", "ix").agg(F.count(F.lit(1)).alias("_c"))
    return (
        per.groupBy("product_family", "holding_key")
        .agg(
            F.count(F.lit(1)).alias("n_distinct"),
            F.sum("_c").alias("n_lots"),
            F.min_by("ix", F.struct((-F.col("_c")).alias("m"), F.col("ix"))).alias("majority"),
            F.max("_c").alias("_top"),
        )
        .where(F.col("n_distinct") > 1)
        .select(
            "product_family",
            "holding_key",
            "n_distinct",
            "n_lots",
            "majority",
            (F.col("_top") / F.col("n_lots")).alias("majority_share"),
        )
    )


# Indexer implied by words in a treasury title's product name.
TREASURY_NAME_INDEXERS = (("IPCA", "IPCA"), ("SELIC", "SELIC"), ("PRE", "PRE_FIXADO"), ("PREFIXADO", "PRE_FIXADO"))


def descriptive_audit(lots: DataFrame) -> DataFrame:
    """Negative indexer percentages, unstable indexers, and treasury indexers that contradict the product name."""
    neg = (
        lots.where(F.coalesce("detail_post_fixed_indexer_percentage", "balances_post_fixed_indexer_percentage") < 0)
        .groupBy("product_family")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("negative_indexer_percentage").alias("check"), "product_family", "n")
    )
    unstable = (
        indexer_majority_vote(lots)
        .groupBy("product_family")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("unstable_indexer").alias("check"), "product_family", "n")
    )
    name = F.upper(F.coalesce("product_name", F.lit("")))
    implied = None
    for word, ix in TREASURY_NAME_INDEXERS:
        cond = name.rlike(rf"\b{word}\b")
        implied = F.when(cond, F.lit(ix)) if implied is None else implied.when(cond, F.lit(ix))
    t = lots.where((F.col("product_family") == TREASURY) & (F.col("admission") == "admit")).select(
        implied.alias("_implied"), "indexer"
    )
    contradict = (
        t.where(F.col("_implied").isNotNull() & F.col("indexer").isNotNull() & (F.col("_implied") != F.col("indexer")))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("treasury_indexer_vs_name").alias("check"), F.lit(TREASURY).alias("product_family"), "n")
    )
    return neg.unionByName(unstable).unionByName(contradict)


def cross_feed_probes(
    lots: DataFrame, holding_rows: DataFrame, staged_transactions: DataFrame, txns: DataFrame, movements: DataFrame
) -> DataFrame:
    """Seven probes across both feeds, one row each with the number of cases found."""
    valid = staged_transactions.where(F.col("payload_valid") & F.col("transaction_id").isNotNull())
    conflicting = (
        valid.groupBy("product_family", "transaction_id")
        .agg(F.count_distinct("gross_amount").alias("_amounts"), F.count_distinct("quantity").alias("_quantities"))
        .where((F.col("_amounts") > 1) | (F.col("_quantities") > 1))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    negative = txns.agg(
        F.count_if((F.col("gross_amount") < 0) | (F.col("quantity") < 0)).alias("n")
    ).unionByName(lots.agg(F.count_if(F.col("gross_amount") < 0).alias("n"))).agg(F.sum("n").alias("n"))
    after_sync = txns.agg(F.count_if(F.col("transaction_date") > F.to_date("snapshot_created_at")).alias("n"))
    currency_switch = (
        lots.where(F.col("currency").isNotNull())
        .groupBy("product_family", "investment_id")
        .agg(F.count_distinct("currency").alias("_c"))
        .agg(F.count_if(F.col("_c") > 1).alias("n"))
    )
    syncs = holding_rows.select("account_id", "product_family", "snapshot_id", "snapshot_created_at").distinct()
    rank_w = Window.partitionBy("account_id", "product_family").orderBy("snapshot_created_at", "snapshot_id")
    ranked = syncs.withColumn("_sync_rank", F.dense_rank().over(rank_w))
    hr = holding_rows.join(ranked.drop("snapshot_created_at"), ["account_id", "product_family", "snapshot_id"])
    hw = Window.partitionBy(*H.HOLDING_SERIES).orderBy("_sync_rank")
    dropout = hr.withColumn("_gap", F.col("_sync_rank") - F.lag("_sync_rank").over(hw)).agg(
        F.count_if(F.col("_gap") > 1).alias("n")
    )
    zero_qty_value = lots.agg(F.count_if((F.col("quantity") == 0) & (F.col("gross_amount") > 0)).alias("n"))
    # quantity changed between consecutive syncs of a holding, with no movement dated in between
    tw = Window.partitionBy(*H.HOLDING_SERIES).orderBy("snapshot_created_at", "snapshot_id")
    changes = (
        holding_rows.select(
            *H.HOLDING_SERIES,
            "snapshot_id",
            "quantity",
            F.to_date("snapshot_created_at").alias("_d"),
            F.lag("quantity").over(tw).alias("_pq"),
            F.lag(F.to_date("snapshot_created_at")).over(tw).alias("_pd"),
        )
        .where(F.col("_pq").isNotNull() & (F.col("quantity") != F.col("_pq")))
    )
    mv = movements.select(*H.HOLDING_SERIES, F.col("transaction_date").alias("_td")).where(F.col("_td").isNotNull())
    explained = changes.join(
        mv,
        [changes[c] == mv[c] for c in H.HOLDING_SERIES]
        + [(mv["_td"] > changes["_pd"]) & (mv["_td"] <= changes["_d"])],
        "left_semi",
    )
    unexplained = changes.join(explained, H.HOLDING_SERIES + ["snapshot_id"], "left_anti").agg(
        F.count(F.lit(1)).alias("n")
    )
    probes = [
        ("conflicting_amounts_under_one_id", conflicting),
        ("negative_amounts", negative),
        ("movement_after_its_snapshot", after_sync),
        ("currency_switch", currency_switch),
        ("holding_dropout", dropout),
        ("zero_quantity_with_value", zero_qty_value),
        ("quantity_change_without_movement", unexplained),
    ]
    return _union([df.select(F.lit(name).alias("probe"), F.col("n").cast("bigint").alias("n")) for name, df in probes])


def history_window_audit(movements: DataFrame, holding_rows: DataFrame, window_months: int = 12) -> DataFrame:
    """Share of third-and-later movements inside the feed's history window, and incomplete rate by movement count."""
    w = Window.partitionBy(*H.HOLDING_SERIES).orderBy(
        effective_date("transaction_date", "movement_type"), "transaction_id"
    )
    m = movements.withColumn("_seq", F.row_number().over(w))
    last_sync = holding_rows.groupBy("account_id", "product_family").agg(
        F.max(F.to_date("snapshot_created_at")).alias("_last")
    )
    mj = m.join(last_sync, ["account_id", "product_family"], "left")
    inside = F.col("transaction_date") >= F.add_months(F.col("_last"), -window_months)
    share = mj.groupBy("product_family").agg(
        F.count_if(F.col("_seq") >= 3).alias("n"),
        F.count_if((F.col("_seq") >= 3) & F.coalesce(inside, F.lit(False))).alias("_in"),
    ).select(
        F.lit("third_and_later_inside_window").alias("metric"),
        "product_family",
        F.lit(None).cast("bigint").alias("n_movements"),
        "n",
        F.try_divide(F.col("_in"), F.col("n")).alias("share"),
    )
    counts = movements.groupBy(*H.HOLDING_SERIES).agg(F.count(F.lit(1)).alias("n_movements"))
    cur_w = Window.partitionBy(*H.HOLDING_SERIES).orderBy(F.col("snapshot_created_at").desc(), F.col("snapshot_id").desc())
    latest = holding_rows.withColumn("_r", F.row_number().over(cur_w)).where(F.col("_r") == 1)
    lj = latest.join(counts, H.HOLDING_SERIES, "left").withColumn(
        "n_movements", F.coalesce("n_movements", F.lit(0))
    )
    rate = lj.groupBy("product_family", "n_movements").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("incomplete").cast("double")).alias("share")
    ).select(F.lit("incomplete_rate_by_movements").alias("metric"), "product_family", "n_movements", "n", "share")
    return share.unionByName(rate)


def restore_values(lots: DataFrame, txns: DataFrame, staged_detail: DataFrame) -> DataFrame:
    """Proposed repairs, never applied to published tables: lost bank movement dates and zero-flap values.

    A zero value counts as a flap only if the lot has a positive value again later.
    """
    rec = recoverable_dates(staged_detail, txns).where(
        (F.col("product_family") == BANK) & F.col("recoverable")
    )
    dates = txns.where(_lost(txns) & (F.col("product_family") == BANK)).join(
        rec.select("product_family", "investment_id", "purchase_date"), ["product_family", "investment_id"]
    ).select(
        F.lit("movement_date").alias("kind"),
        "product_family",
        F.col("transaction_id").alias("record_id"),
        "snapshot_id",
        F.col("staged_transaction_date").cast("string").alias("original"),
        F.col("purchase_date").cast("string").alias("restored"),
    )
    w = Window.partitionBy("product_family", "investment_id").orderBy("snapshot_created_at", "snapshot_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    later = Window.partitionBy("product_family", "investment_id").orderBy("snapshot_created_at", "snapshot_id").rowsBetween(
        1, Window.unboundedFollowing
    )
    b = lots.where(F.col("has_balances")).withColumns(
        {
            "_last_price": F.last(F.when(F.col("gross_amount") > 0, F.col("unit_price")), ignorenulls=True).over(w),
            "_recovers": F.coalesce(F.max(F.col("gross_amount") > 0).over(later), F.lit(False)),  # else it was sold or written off
        }
    )
    flap = (F.col("gross_amount") == 0) & (F.col("quantity") > 0) & F.col("_last_price").isNotNull() & F.col("_recovers")
    flaps = b.where(flap).select(
        F.lit("zero_flap_value").alias("kind"),
        "product_family",
        F.col("investment_id").alias("record_id"),
        "snapshot_id",
        F.col("gross_amount").cast("string").alias("original"),
        F.round(F.col("quantity").cast("double") * F.col("_last_price"), 2).cast("string").alias("restored"),
    )
    return dates.unionByName(flaps)


def net_worth_over_time(fct: DataFrame, start=None, end=None) -> DataFrame:
    """Each customer's reported value per day: the latest sync per account and family as of that day, summed.

    Every holding row counts from its sync's day until the day before the
    account and family's next sync (or through ``end``). Reported gross is used
    because the replayed quantity is not as of a day.
    """
    per_sync = fct.groupBy("party_id", "account_id", "product_family", "snapshot_id", "snapshot_created_at").agg(
        F.sum("gross_amount_reported").alias("_gross")
    )
    day = F.to_date("snapshot_created_at")
    w = Window.partitionBy("account_id", "product_family").orderBy("snapshot_created_at", "snapshot_id")
    s = per_sync.withColumn("_day", day).withColumn("_next", F.lead(day).over(w))
    last_day = F.lit(end).cast("date") if end is not None else None
    # keep the latest sync of each day only
    wd = Window.partitionBy("account_id", "product_family", "_day").orderBy(
        F.col("snapshot_created_at").desc(), F.col("snapshot_id").desc()
    )
    s = s.withColumn("_r", F.row_number().over(wd)).where(F.col("_r") == 1)
    s = s.withColumn("_next", F.lead("_day").over(Window.partitionBy("account_id", "product_family").orderBy("_day")))
    if last_day is None:
        # one scalar: the last sync day in the table
        last_day = F.lit(fct.agg(F.max(F.to_date("snapshot_created_at"))).first()[0])
    s = s.withColumn("_end", last_day)
    until = F.coalesce(F.date_sub("_next", 1), F.col("_end"))
    days = s.select(
        "party_id", "account_id", "_gross", F.explode(F.sequence("_day", F.greatest(until, F.col("_day")))).alias("day")
    )
    if start is not None:
        days = days.where(F.col("day") >= F.lit(start).cast("date"))
    if end is not None:
        days = days.where(F.col("day") <= F.lit(end).cast("date"))
    return days.groupBy("party_id", "day").agg(
        F.sum("_gross").cast(MEASURE).alias("gross_total"), F.count_distinct("account_id").alias("n_accounts")
    )


def party_requests_resolved(requests: DataFrame, raw_positions: DataFrame, raw_transactions: DataFrame) -> DataFrame:
    """Customer data requests resolved to known parties, with the first request of each party and kind marked."""
    from holdwise.functions.columns import ascii_lower, trim_ws

    norm = lambda c: ascii_lower(trim_ws(c))
    known = (
        raw_positions.select(norm("party_id").alias("party_key"))
        .unionByName(raw_transactions.select(norm("party_id").alias("party_key")))
        .distinct()
        .withColumn("known", F.lit(True))
    )
    r = requests.select(
        "request_id",
        norm("party_id").alias("party_key"),
        norm("request_kind").alias("kind"),
        "requested_at",
    )
    w = Window.partitionBy("party_key", "kind").orderBy("requested_at", "request_id")
    return (
        r.join(known, "party_key", "left")
        .select(
            "request_id",
            "party_key",
            "kind",
            "requested_at",
            F.coalesce("known", F.lit(False)).alias("known"),
            (F.row_number().over(w) == 1).alias("first_request"),
        )
    )


def decision_matrix(lots: DataFrame, holding_rows: DataFrame) -> DataFrame:
    """Occurrences and chosen treatment of the eight defects that only several records together show.

    The first five count duplicate groups: lots of one natural key in one sync and
    account. A partition with a zero-valued lot also counts as a partition.
    """
    q, g = F.col("quantity"), F.col("gross_amount")
    groups = (
        lots.where(F.col("natural_key").isNotNull())
        .groupBy(*ADMISSION_GROUP)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.coalesce(F.min(q) == F.max(q), F.lit(True)).alias("same_quantity"),
            F.coalesce(F.min(g) == F.max(g), F.lit(True)).alias("same_gross"),
            F.bool_or(F.coalesce(g, F.lit(0)) == 0).alias("zero_lot"),
            F.bool_or(F.col("admission") == "reject_zero_duplicate").alias("resolved"),
        )
        .where("n > 1")
    )
    flagged = lambda flag: F.array_contains("flags", flag)
    defects = [
        (groups, "hard_duplicate", F.expr("same_quantity AND same_gross"), "first copy admitted, the others rejected"),
        (groups, "partition", F.expr("NOT same_quantity"), "separate lots: all admitted and summed"),
        (groups, "partition_with_zero_lot", F.expr("NOT same_quantity AND zero_lot"), "admitted and summed; the holding is flagged lot:zero_kept"),
        (groups, "zero_copy", F.expr("same_quantity AND NOT same_gross AND resolved"), "zero copy rejected; the other admitted and flagged"),
        (groups, "conflict", F.expr("same_quantity AND NOT same_gross AND NOT resolved"), "whole group quarantined"),
        (holding_rows, "id_replaced", flagged("investment_id:replaced"), "the natural key continues the holding; flagged"),
        (holding_rows, "zero_flap", flagged("gross:zero_transient"), "delivered zero kept and flagged"),
        (lots, "missing_identity", F.col("natural_key").isNull(), "admitted on its own, merged with nothing; flagged"),
    ]
    parts = []
    for table in (groups, holding_rows, lots):  # one pass over each
        own = [(name, condition, treatment) for df, name, condition, treatment in defects if df is table]
        counted = table.agg(*[F.count_if(condition).alias(name) for name, condition, _ in own])
        rows = [F.struct(F.lit(n).alias("defect"), F.col(n).alias("occurrences"), F.lit(t).alias("treatment")) for n, _, t in own]
        parts.append(counted.select(F.inline(F.array(*rows))))
    return _union(parts)
