"""Audit jobs over the landed feeds, each a function of (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdwise.operators import audits as A
from holdwise.operators import holdings as H
from holdwise.operators.staging import stage_transactions as _stage_transactions
from holdwise.plans.jobs import build_from
from holdwise.sources import feeds
from holdwise.sources.workspace import stored


def feed_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.feed_overview(feeds.raw_positions(spark, base_dir), feeds.raw_transactions(spark, base_dir))


def institution_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.institution_profile(feeds.raw_positions(spark, base_dir))


def institution_name_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.institution_name_conflicts(feeds.raw_positions(spark, base_dir), feeds.raw_transactions(spark, base_dir))


def accounts_per_party_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.accounts_per_party_histogram(feeds.raw_positions(spark, base_dir))


def ingest_lag_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.ingest_lag_percentiles(feeds.raw_positions(spark, base_dir))


def ingest_lag_percentiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.ingest_lag_percentiles_approx(feeds.raw_positions(spark, base_dir))


def payload_census(spark: SparkSession, base_dir: str) -> DataFrame:
    b = build_from(spark, base_dir)
    return A.payload_census(b.raw_positions, b.staged_transactions)


def pairing_census(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.pairing_census(feeds.raw_positions(spark, base_dir))


def decimal_tail_census(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.decimal_tail_census(build_from(spark, base_dir).staged_detail)


def multi_id_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.multi_id_keys(build_from(spark, base_dir).lots)


def zero_flaps(spark: SparkSession, base_dir: str) -> DataFrame:
    b = build_from(spark, base_dir)
    from holdwise.operators.holdings import sum_lots

    return A.zero_flaps(b.lots, sum_lots(b.lots))


def envelope_integrity(spark: SparkSession, base_dir: str) -> DataFrame:
    b = build_from(spark, base_dir)
    return A.envelope_integrity(b.staged_detail, b.staged_balances, b.staged_transactions)


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.null_profile(feeds.raw_positions(spark, base_dir))


def top_bad_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.top_bad_values(feeds.raw_positions(spark, base_dir))


def enum_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    b = build_from(spark, base_dir)
    return A.enum_violations(b.staged_detail, b.staged_transactions)


def contradiction_census(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.contradiction_census(build_from(spark, base_dir).staged_detail)


def defects_by_institution(spark: SparkSession, base_dir: str) -> DataFrame:
    b = build_from(spark, base_dir)
    return A.defects_by_institution(b.staged_detail, b.staged_balances, b.staged_transactions)


def key_gates(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.key_gates(build_from(spark, base_dir).lots)


def falsify_key(spark: SparkSession, base_dir: str) -> DataFrame:
    b = build_from(spark, base_dir)
    return A.falsify_key(b.staged_detail, b.lots)


def duplicate_census(spark: SparkSession, base_dir: str) -> DataFrame:
    b = build_from(spark, base_dir)
    return A.duplicate_census(b.lots, b.duplicate_groups)


def group_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    b = build_from(spark, base_dir)
    return A.group_diff(b.lots, b.duplicate_groups)


def conflict_history(spark: SparkSession, base_dir: str) -> DataFrame:
    b = build_from(spark, base_dir)
    return A.conflict_history(b.lots, b.duplicate_groups)


def movement_carriers(spark: SparkSession, base_dir: str) -> DataFrame:
    b = build_from(spark, base_dir)
    return A.movement_carriers(b.keyed_transactions, b.staged_transactions)


def conflict_witness(spark: SparkSession, base_dir: str) -> DataFrame:
    b = build_from(spark, base_dir)
    return A.conflict_witness(b.lots, b.duplicate_groups, b.canonical_transactions)


def id_handoffs(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.id_handoffs(build_from(spark, base_dir).lots)


def key_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.key_timeline(build_from(spark, base_dir).lots)


def decision_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    b = build_from(spark, base_dir)
    return A.decision_matrix(b.lots, b.holding_rows)


def receipt_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.receipt_deliveries(_stage_transactions(feeds.raw_transactions(spark, base_dir), keep_json=True))


def running_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.running_ledger(build_from(spark, base_dir).canonical_transactions)


def frozen_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.frozen_fields(build_from(spark, base_dir).lots)


def first_receipt_match(spark: SparkSession, base_dir: str) -> DataFrame:
    b = build_from(spark, base_dir)
    return A.first_receipt_match(b.lots, b.canonical_transactions)


def replay_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    b = build_from(spark, base_dir)
    return A.replay_verdicts(b.lots, b.canonical_transactions)


def ordering_sensitivity(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.ordering_sensitivity(build_from(spark, base_dir).canonical_transactions)


def lost_date_census(spark: SparkSession, base_dir: str) -> DataFrame:
    b = build_from(spark, base_dir)
    return A.lost_date_census(b.lots, b.canonical_transactions)


def recoverable_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    b = build_from(spark, base_dir)
    return A.recoverable_dates(b.staged_detail, b.canonical_transactions)


def zero_value_recovery(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.zero_value_recovery(build_from(spark, base_dir).lots)


def arithmetic_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.arithmetic_audit(build_from(spark, base_dir).lots)


def indexer_majority_vote(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.indexer_majority_vote(build_from(spark, base_dir).lots)


def descriptive_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.descriptive_audit(build_from(spark, base_dir).lots)


def cross_feed_probes(spark: SparkSession, base_dir: str) -> DataFrame:
    b = build_from(spark, base_dir)
    rows = stored(b.holding_rows.select(*H.HOLDING_ROW, "snapshot_created_at", "quantity"), "audits/holding_rows")
    return A.cross_feed_probes(b.lots, rows, b.staged_transactions, b.canonical_transactions, b.movements)


def history_window_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    b = build_from(spark, base_dir)
    return A.history_window_audit(b.movements, b.holding_rows)


def restore_values(spark: SparkSession, base_dir: str) -> DataFrame:
    b = build_from(spark, base_dir)
    return A.restore_values(b.lots, b.canonical_transactions, b.staged_detail)


def net_worth_over_time(spark: SparkSession, base_dir: str) -> DataFrame:
    columns = ["party_id", "account_id", "product_family", "snapshot_id", "snapshot_created_at", "gross_amount_reported"]
    return A.net_worth_over_time(stored(build_from(spark, base_dir).fct_holdings.select(*columns), "audits/holding_values"))


def party_requests_resolved(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.party_requests_resolved(
        feeds.party_requests(spark, base_dir), feeds.raw_positions(spark, base_dir), feeds.raw_transactions(spark, base_dir)
    )
