"""Movements: canonical transactions, their holding, and cross-id de-duplication.

A provider re-delivers each movement with every later sync and from two
endpoints, so the canonical table collapses copies per transaction id with a
map-side-combined aggregate. A replacing or duplicate lot id can also re-issue
the same event under a fresh transaction id; those twins are collapsed by
comparing content, unless the two ids were admitted side by side as real lots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdwise.functions.columns import null_placeholder_date
from holdwise.operators.lots import latest_by
from holdwise.sources.lookups import bounded_broadcast

TXN_KEY = ["product_family", "transaction_id"]

CANONICAL_COLUMNS = [
    "product_family",
    "transaction_id",
    "investment_id",
    "account_id",
    "party_id",
    "institution_id",
    "snapshot_id",
    "ingested_at",
    "payload_source",
    "movement_type",
    "transaction_type",
    "transaction_type_additional_info",
    "transaction_date",
    "quantity",
    "gross_amount",
    "net_amount",
    "currency",
]


def canonical_transactions(staged: DataFrame) -> DataFrame:
    """One row per (product_family, transaction_id): the newest valid delivery.

    Newest is by ingested_at, then snapshot_id, then payload_source, all
    descending, so the 7-day endpoint wins a tie with the 12-month one.
    Placeholder movement dates become NULL; ``staged_transaction_date`` keeps
    the delivered value for audits. Extra envelope columns ride along.
    """
    valid = staged.where(F.col("payload_valid") & F.col("transaction_id").isNotNull())
    latest = latest_by(
        valid.drop("payload_valid"),
        TXN_KEY,
        ["ingested_at", "snapshot_id", "payload_source"],
    )
    return latest.withColumns(
        {
            "staged_transaction_date": F.col("transaction_date"),
            "transaction_date": null_placeholder_date("transaction_date"),
        }
    )


def holding_of_ids(lots: DataFrame) -> DataFrame:
    """Each (family, investment_id)'s greatest natural key over all its lots, any verdict or sync."""
    return lots.groupBy("product_family", "investment_id").agg(
        F.max("natural_key").alias("id_natural_key")
    )


def attach_holding_key(txns: DataFrame, lots: DataFrame) -> DataFrame:
    """Tie each movement to a holding: its id's greatest natural key, else the id itself."""
    keyed = txns.join(holding_of_ids(lots), ["product_family", "investment_id"], "left")
    return keyed.withColumn(
        "holding_key", F.coalesce(F.col("id_natural_key"), F.col("investment_id"))
    ).drop("id_natural_key")


ADMISSION_GROUP = ["product_family", "snapshot_id", "account_id", "natural_key"]


def _distinct_values(c: str) -> Column:
    """Distinct values of ``c`` in a group, NULL counting as a value of its own."""
    return F.count_distinct(c) + F.when(F.count_if(F.col(c).isNull()) > 0, 1).otherwise(0)


def varied_admitted_members(lots: DataFrame) -> DataFrame:
    """Admitted keyed lots in groups (family, sync, account, key) whose members show more than one gross.

    Only these lots can make two ids co-admitted real lots. They are marked when
    their sync is judged, so no other lot is moved to find them.
    """
    return lots.where("gross_varies").select(*ADMISSION_GROUP, "investment_id", "gross_amount")


def co_admitted_pairs(lots: DataFrame) -> DataFrame:
    """Id pairs admitted together in one sync, account and key with different gross.

    Such a pair is two real lots of one holding, not a record and its copy.
    The output is pairs by definition: an equi self-join within each varied
    (family, sync, account, key) group, with ``a < b`` and a null-safe gross
    difference as residuals. The build itself never materializes pairs (see
    :func:`protected_events`).
    """
    members = varied_admitted_members(lots)
    a = members.alias("a")
    b = members.alias("b")
    cond = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ADMISSION_GROUP] + [
        F.col("a.investment_id") < F.col("b.investment_id"),
        ~F.col("a.gross_amount").eqNullSafe(F.col("b.gross_amount")),
    ]
    return (
        a.join(b, cond)
        .select(
            F.col("a.product_family").alias("product_family"),
            F.col("a.investment_id").alias("id_a"),
            F.col("b.investment_id").alias("id_b"),
        )
        .distinct()
    )


def protected_events(carriers: DataFrame, lots: DataFrame) -> DataFrame:
    """Events two of whose carrier ids were co-admitted with different gross in some sync.

    Equivalent to "some co-admitted pair has both ids among the carriers",
    without forming pairs: join each carrier to its admitted lots in varied
    groups and keep the events whose carriers in one group show two or more
    gross values.
    """
    members = varied_admitted_members(lots)
    j = carriers.join(members, ["product_family", "investment_id"])
    return (
        j.groupBy("_event", *ADMISSION_GROUP)
        .agg(_distinct_values("gross_amount").alias("_n_values"))
        .where(F.col("_n_values") > 1)
        .select("_event")
        .distinct()
    )


EVENT_FIELDS = [
    "product_family",
    "account_id",
    "holding_key",
    "transaction_date",
    "movement_type",
    "transaction_type",
    "transaction_type_additional_info",
    "quantity",
    "gross_amount",
    "currency",
]


def event_key() -> Column:
    """The null-safe identity of one economic event; net is not part of it."""
    return F.struct(*[F.col(c) for c in EVENT_FIELDS])


def dedup_reissued(keyed_txns: DataFrame, lots: DataFrame) -> DataFrame:
    """Collapse an event re-issued under several ids of one holding, unless two of its ids are real lots.

    An event spanning more than one id, with no two carriers co-admitted with
    different gross in one sync, keeps only the rows of the id whose row is
    least by (ingested_at, investment_id); survivors get ``reissued`` true.
    Copies under one id always stay. Grouping uses the event struct, so NULL
    fields compare equal; an event's rows share its account and holding, so
    the groups are small.
    """
    ev = keyed_txns.withColumn("_event", event_key())
    carriers = ev.select("_event", "product_family", "investment_id").distinct()
    stats = ev.groupBy("_event").agg(
        F.count_distinct("investment_id").alias("_n_ids"),
        F.min(F.struct("ingested_at", "investment_id"))["investment_id"].alias("_keep_id"),
    )
    protected = protected_events(carriers, lots).withColumn("_protected", F.lit(True))
    decided = stats.join(protected, "_event", "left").select(
        "_event",
        "_keep_id",
        ((F.col("_n_ids") > 1) & F.col("_protected").isNull()).alias("reissued"),
    )
    return (
        ev.join(decided, "_event")
        .where(~F.col("reissued") | (F.col("investment_id") == F.col("_keep_id")))
        .drop("_event", "_keep_id")
    )


def rejected_rows(lots: DataFrame, txns: DataFrame, survivors: DataFrame) -> DataFrame:
    """What the build held back: rejected or quarantined lots, and movements dropped as re-issued twins."""
    held = lots.where(F.col("admission") != "admit").select(
        F.lit("lot").alias("kind"),
        "product_family",
        F.col("investment_id").alias("record_id"),
        "snapshot_id",
        F.col("admission").alias("reason"),
    )
    dropped = txns.join(survivors.select(*TXN_KEY), TXN_KEY, "left_anti").select(
        F.lit("movement").alias("kind"),
        "product_family",
        F.col("transaction_id").alias("record_id"),
        "snapshot_id",
        F.lit("reissued_twin").alias("reason"),
    )
    return held.unionByName(dropped)


def categorize(survivors: DataFrame, categories: DataFrame) -> DataFrame:
    """Map each movement's family transaction type to a user-facing category; unknown types are 'other'.

    The mapping is a lookup with one row per family and type; it is broadcast
    when its size check passes, so the movements are not shuffled for it.
    """
    mapping = categories.select(
        F.col("product_family").alias("_pf"),
        F.col("transaction_type").alias("_tt"),
        F.col("category").alias("_category"),
    ).dropDuplicates(["_pf", "_tt"])
    trimmed = F.regexp_replace(F.col("transaction_type"), r"^\s+|\s+\z", "")
    joined = survivors.join(
        bounded_broadcast(mapping),
        (F.col("product_family") == F.col("_pf")) & (trimmed == F.col("_tt")),
        "left",
    )
    return joined.withColumn("category", F.coalesce(F.col("_category"), F.lit("other"))).drop(
        "_pf", "_tt", "_category"
    )
