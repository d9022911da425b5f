"""Jobs that write: raw loads, the full build, incremental refreshes, compaction, exports and erasure.

All of them write new versions under the session's shared folder
(``spark.checkpoint.dir``) and switch catalog tables only after a complete
write, so a lost executor or a failed run never leaves a half-written table
live. Materialized stages are read back from storage, which also cuts the
lineage for everything downstream.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.operators import gates
from holdwise.operators import holdings as H
from holdwise.operators import incremental as I
from holdwise.operators import lots as L
from holdwise.operators import marts as M
from holdwise.operators import movements as MV
from holdwise.operators import quality as Q
from holdwise.operators import retention
from holdwise.operators.changes import published_changes
from holdwise.operators.staging import stage_transactions
from holdwise.plans import jobs
from holdwise.plans.build import Build
from holdwise.plans.quality_jobs import CONTRACTS
from holdwise.sources import feeds, sinks
from holdwise.sources.buckets import read_buckets, upsert_buckets
from holdwise.sources.releases import go_live, serving, withdraw_earlier
from holdwise.sources.workspace import (
    new_version_dir,
    publish,
    read_version,
    recorded_folders,
    remove_folders,
    run_dir,
    write_version,
)

BUILD_SCHEMA = "holdwise"
FRESHNESS_NOW = "2026-07-09 00:00:00"

CANONICAL_LOT_OUTPUT = [
    "snapshot_id",
    "investment_id",
    "account_id",
    "product_family",
    "ingested_at",
    "natural_key",
    "admission",
    "quantity",
    "gross_amount",
    "net_amount",
    "flags",
]

CANONICAL_TXN_OUTPUT = [
    "product_family",
    "transaction_id",
    "investment_id",
    "account_id",
    "snapshot_id",
    "ingested_at",
    "payload_source",
    "movement_type",
    "transaction_date",
    "quantity",
    "gross_amount",
    "currency",
]


def raw_feed_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the landed position feed into a raw catalog table, replacing any earlier load."""
    return sinks.load_raw(spark, base_dir, "raw_positions")


def source_freshness(spark: SparkSession, base_dir: str, now: str = FRESHNESS_NOW) -> DataFrame:
    """Age of the newest arrival of each feed against a fixed clock."""
    return I.source_freshness(
        {"positions": feeds.raw_positions(spark, base_dir), "transactions": feeds.raw_transactions(spark, base_dir)},
        now,
    )


def compact_clustered_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewrite the position feed into ~128 MB files clustered by customer, then sync time."""
    return sinks.compact(feeds.raw_positions(spark, base_dir), f"{sinks.RAW_SCHEMA}.raw_positions_clustered")


def erase_parties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove every customer with an erase request from both feeds and the published build; returns the remaining position rows."""
    erased = sinks.erased_parties(feeds.party_requests(spark, base_dir))
    out = sinks.erase_everywhere(
        {
            "raw_positions": feeds.raw_positions(spark, base_dir),
            "raw_transactions": feeds.raw_transactions(spark, base_dir),
        },
        erased,
        sinks.RAW_SCHEMA,
    )
    erase_from_build(erased, Build(out["raw_positions"], out["raw_transactions"]))
    return out["raw_positions"]


def erase_from_build(erased: DataFrame, remaining: Build, schema: str = BUILD_SCHEMA) -> None:
    """Release the live tables of a build, if there are any, without the erased customers.

    The holdings dimension names no customer but may describe what only an erased
    one held, so it is built anew from the ``remaining`` rows.
    """
    spark = erased.sparkSession
    live = {r.table_name: read_version(spark, r.location) for r in serving(spark, schema).collect()}
    tables = {name: sinks.without_parties(t, erased) for name, t in live.items() if "party_id" in t.columns}
    if "dim_holding" in live:
        tables["dim_holding"] = remaining.dim_holding
    if tables:
        locations = {name: write_fact(df, name, schema, sinks.files_for(live[name])) for name, df in tables.items()}
        go_live(spark, schema, new_release(), locations, M.COLUMN_COMMENTS)


CANONICAL_STAGES = ("canonical_lots", "canonical_transactions", "movements")


def purge_parties(requests: DataFrame, schema: str, earlier: list[str], build: Build) -> DataFrame:
    """Leave no row of erased customers in what this run has stored; returns one receipt per customer.

    ``build`` has been released in ``schema`` from the feeds stored in ``<schema>_raw``, and
    ``earlier`` lists every folder written until then. Feeds, canonical tables and the live
    release are written anew without the customers, then all earlier folders are removed.
    ``n_left`` is counted by reading all folders that are there afterwards.
    """
    spark = requests.sparkSession
    erased = sinks.erased_parties(requests)
    wanted = requests.where(sinks.normalize_party("request_kind") == "erase").groupBy(sinks.normalize_party("party_id").alias("party_key")).agg(
        F.count(F.lit(1)).alias("n_requests"), F.min("requested_at").alias("first_requested_at")
    )
    per_party = lambda df, name: df.groupBy(sinks.normalize_party("party_id").alias("party_key")).agg(F.count(F.lit(1)).alias(name))
    receipts = wanted.join(per_party(build.raw_positions, "n_positions"), "party_key", "left").join(
        per_party(build.raw_transactions, "n_transactions"), "party_key", "left"
    )
    counted = read_version(spark, write_version(receipts, new_version_dir(spark, f"{schema}/receipts")))

    with recorded_folders() as written:
        feeds_left = sinks.erase_everywhere({"raw_positions": build.raw_positions, "raw_transactions": build.raw_transactions}, erased, f"{schema}_raw")
        stages = {name: read_version(spark, build.stage_locations[name]) for name in CANONICAL_STAGES}
        canonical = sinks.erase_everywhere(stages, erased, f"{schema}_canonical")
        remaining = Build(feeds_left["raw_positions"], feeds_left["raw_transactions"])
        remaining.lots = canonical["canonical_lots"]  # judged account by account, so the others' lots stay as they were
        erase_from_build(erased, remaining, schema)
        publish(spark.table(f"{schema}_audit.build_checks"), f"{schema}_audit.build_checks")
    withdraw_earlier(spark, schema)
    there = remove_folders(spark, earlier) + written

    tables = [t for t in (read_version(spark, location) for location in there) if "party_id" in t.columns]
    left = per_party(reduce(DataFrame.unionByName, [t.select("party_id") for t in tables]), "n_left")
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return counted.join(left, "party_key", "left").select(
        "party_key", "n_requests", "first_requested_at", zero("n_positions"), zero("n_transactions"), zero("n_left")
    )


def purge_erased_parties(spark: SparkSession, base_dir: str, schema: str = "holdwise_purge") -> DataFrame:
    """Load and build the feeds, then purge every customer with an erase request from all that was stored."""
    with recorded_folders() as earlier:
        for name in ("raw_positions", "raw_transactions"):
            sinks.load_raw(spark, base_dir, name, f"{schema}_raw")
        b = Build(spark.table(f"{schema}_raw.raw_positions"), spark.table(f"{schema}_raw.raw_transactions"), materialize_staging=True)
        release_build(b, schema)
    return purge_parties(feeds.party_requests(spark, base_dir), schema, earlier, b)


def prune_raw_feeds(spark: SparkSession, base_dir: str, schema: str = "holdwise_pruned") -> DataFrame:
    """Load both feeds, then purge the deliveries that no build needs any more; returns what was removed.

    The feeds are written anew without them, and the folders of the earlier versions removed.
    """
    with recorded_folders() as earlier:
        stored = {name: sinks.load_raw(spark, base_dir, name, schema) for name in retention.NEEDED}
    left = {name: publish(needed(stored[name]), f"{schema}.{name}") for name, needed in retention.NEEDED.items()}
    report = write_version(retention.pruning_report(stored, left), new_version_dir(spark, f"{schema}/report"))
    remove_folders(spark, earlier)
    return read_version(spark, report)


def party_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """One CSV per customer with an export request, for each wealth report; returns each one's current file.

    A report without rows for a customer counts as failed, and the customer's earlier file stays current.
    """
    b = jobs.build_from(spark, base_dir)
    req = feeds.party_requests(spark, base_dir)
    wanted = req.where(sinks.normalize_party("request_kind") == "export").select(
        sinks.normalize_party("party_id").alias("_key")
    )
    # Requests name customers loosely (case, padding); export under the feed's own id.
    parties = (
        b.raw_positions.select("party_id")
        .distinct()
        .withColumn("_key", sinks.normalize_party("party_id"))
        .join(wanted.distinct(), "_key", "left_semi")
        .select("party_id")
    )
    root = run_dir(spark, "party-export")
    holdings = M.wealth_holdings(b.stored_holdings, b.dim_holding, parties, ordered=False)
    movements = M.wealth_movements(b.fct_movements, b.stored_holdings, b.dim_holding, parties, ordered=False)
    out = []
    for name, report, order in (
        ("holdings", holdings, [F.col("gross_amount").desc_nulls_last(), F.col("holding_key").asc_nulls_last()]),
        ("movements", movements, [F.col("transaction_date").asc_nulls_last(), F.col("transaction_id").asc_nulls_last()]),
    ):
        status = sinks.export_parties(report, parties, f"{root}/{name}", order)
        out.append(status.withColumn("report", F.lit(name)).withColumn("location", F.lit(f"{root}/{name}")))
    return sinks.record_exports(out[0].unionByName(out[1]))


# ---------------------------------------------------------------- the full build


def new_release() -> str:
    """A name for a release; later ones sort behind earlier ones."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class Release:
    """What became of a build: its name, the error rules it broke, and where its tables lie."""

    name: str
    failed_rules: list[str]
    locations: dict[str, str]

    @property
    def went_live(self) -> bool:
        return not self.failed_rules


def check_tables(spark: SparkSession, locations: dict[str, str]) -> DataFrame:
    """Written tables against their output contracts, one row per rule."""
    checks = [Q.contract_checks(read_version(spark, loc), CONTRACTS[name]) for name, loc in locations.items()]
    return reduce(DataFrame.unionByName, checks)


def write_fact(df: DataFrame, name: str, schema: str, n_files: int = 1) -> str:
    """Write a published table; facts are clustered by customer, then time, so that reports on one customer skip files."""
    location = new_version_dir(df.sparkSession, f"{schema}/{name}")
    if name in M.CLUSTERED_BY:
        return sinks.write_clustered(df, location, M.CLUSTERED_BY[name], n_files)
    return write_version(df, location)


def release_build(b: Build, schema: str = BUILD_SCHEMA, file_bytes: int = sinks.TARGET_FILE_BYTES) -> Release:
    """Write the three published tables and serve them together, if no error rule fails.

    Error rules are those of the staged tables (filled envelopes, no differing
    deliveries of one grain) and the output contracts. All are judged before anything
    goes live; after a failure, the release before keeps serving. Every rule's count,
    warnings included, is recorded in ``<schema>_audit.build_checks``.
    """
    if not b.materialize_staging:
        raise ValueError("a release needs a build with materialize_staging, which counts its staging failures")
    spark = b.raw_positions.sparkSession
    lots, movements = b.lots, b.movements
    tables = {
        "fct_holdings": (M.fct_holdings(H.build_holdings(lots, movements)), sinks.files_for(lots, file_bytes)),
        "dim_holding": (M.dim_holding(lots), 1),
        "fct_movements": (M.fct_movements(movements), sinks.files_for(movements, file_bytes)),
    }
    locations = {name: write_fact(df, name, schema, n_files) for name, (df, n_files) in tables.items()}
    staging = gates.add_up(*b.staging_failures.values(), gates.grain_failures(b.raw_positions, b.raw_transactions))
    counted = [("staging", rule, gates.SEVERITY[rule], None, n, n > 0) for rule, n in staging.items()]
    checks = [
        spark.createDataFrame(counted, "table string, rule string, severity string, n_rows bigint, n_fail bigint, failed boolean"),
        Q.run_checks(lots, Q.canonical_lot_rules(), "canonical_lots"),
        check_tables(spark, locations),
    ]
    audit = publish(reduce(DataFrame.unionByName, checks), f"{schema}_audit.build_checks")
    broken = audit.where((F.col("severity") == Q.ERROR) & F.col("failed") & (F.col("table") != "canonical_lots"))
    failed = sorted({r.rule if r.table == "staging" else "output_contract" for r in broken.select("table", "rule").collect()})
    release = Release(new_release(), failed, locations)
    if release.went_live:
        go_live(spark, schema, release.name, locations, M.COLUMN_COMMENTS)
    return release


def release_changes(spark: SparkSession, before: Release, after: Release) -> DataFrame:
    """What ``after`` changes in the published tables of ``before``."""
    tables = lambda release: {name: read_version(spark, location) for name, location in release.locations.items()}
    return published_changes(tables(before), tables(after))


def write_build(b: Build, schema: str = BUILD_SCHEMA) -> DataFrame:
    """Release a build; returns what was written, with each published table's status."""
    spark, release = b.raw_positions.sparkSession, release_build(b, schema)
    status = dict.fromkeys(release.locations, "published" if release.went_live else "refused")
    status |= dict.fromkeys(b.stage_locations, "materialized")
    locations = release.locations | b.stage_locations
    summary = [(name, read_version(spark, loc).count(), status[name], loc) for name, loc in locations.items()]
    return spark.createDataFrame(summary, "table string, n_rows bigint, status string, location string")


def publish_table(df: DataFrame, name: str, n_files: int = 1, schema: str = BUILD_SCHEMA) -> DataFrame:
    """Write one published table, check its contract, and serve it beside the live release's other tables.

    Raises :class:`~holdwise.operators.quality.QualityGateError`, with nothing published,
    if the contract is broken. Returns the table as written.
    """
    spark, locations = df.sparkSession, {name: write_fact(df, name, schema, n_files)}
    broken = check_tables(spark, locations).where((F.col("severity") == Q.ERROR) & F.col("failed")).collect()
    if broken:
        raise Q.QualityGateError(f"{name} not published: " + ", ".join(f"{r.rule} ({r.n_fail} rows)" for r in broken))
    go_live(spark, schema, new_release(), locations, M.COLUMN_COMMENTS)
    return read_version(spark, locations[name])


def fct_movements_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build, check and publish the movements fact; returns it as published."""
    b = jobs.build_from(spark, base_dir)
    return publish_table(b.fct_movements, "fct_movements", sinks.files_for(b.movements))


def dim_holding_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build, check and publish the holdings dimension; returns it as published."""
    return publish_table(jobs.build_from(spark, base_dir).dim_holding, "dim_holding")


def full_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole build from both raw feeds to the three published tables.

    The staged tables are written too, since both the staging rules and the
    canonical layer read them: each payload is then parsed once per build.
    """
    b = Build(
        feeds.raw_positions(spark, base_dir), feeds.raw_transactions(spark, base_dir), materialize_staging=True
    )
    return write_build(b)


# ---------------------------------------------------------------- incremental canonical tables


def canonical_from(raw_transactions: DataFrame) -> DataFrame:
    return MV.canonical_transactions(stage_transactions(raw_transactions))


def _boundary(spark: SparkSession, version: str | None, since=None):
    """Arrivals from when on a run reads: ``since`` for a backfill, else the target's newest; None for an absent or empty target."""
    newest = I.watermark(read_buckets(spark, version)) if version else None
    return newest if since is None or newest is None else since


def refresh_transactions(raw_transactions: DataFrame, version: str | None, since=None) -> str:
    """One incremental run of the canonical transactions table; returns the new version.

    Rows at or after the target's greatest arrival (or ``since``, a backfill
    boundary) are re-judged and replace target rows by (family, transaction
    id). Only buckets that change are written; see :mod:`holdwise.sources.buckets`.
    """
    spark = raw_transactions.sparkSession
    boundary = _boundary(spark, version, since)
    changes = canonical_from(I.new_arrivals(raw_transactions, boundary))
    return upsert_buckets(spark, version if boundary is not None else None, changes, MV.TXN_KEY, "canonical_transactions")


def rebuild_transactions(raw_transactions: DataFrame) -> str:
    """Full mode: the canonical transactions table rebuilt from every row."""
    return refresh_transactions(raw_transactions, None)


def refresh_lots(raw_positions: DataFrame, version: str | None, since=None) -> str:
    """One incremental run of the canonical lots table; returns the new version.

    Every sync with a row at or after the target's greatest arrival (or ``since``) is
    read whole and judged anew, since a late lot can change the verdict on its siblings.
    Its lots replace the stored ones. An absent or empty target is loaded in full.
    """
    spark = raw_positions.sparkSession
    boundary = _boundary(spark, version, since)
    changes = L.touched_lots(raw_positions, boundary)
    return upsert_buckets(spark, version if boundary is not None else None, changes, L.LOT_KEY, "canonical_lots", bucket_by=L.SYNC)
