"""Refresh only the holdings that new arrivals touched, each over its full timeline.

A stored build state is the canonical lots, the canonical movements and the holdings
fact written by an earlier run, all in buckets by customer. After new arrivals (rows
ingested at or after ``since``):

1. every sync with a new position row is re-judged whole, and its lots replace
   the stored ones; new movements replace theirs;
2. the touched holding series are those of the changed lots, before and after, and
   those that any changed movement or any movement of a changed lot's id belongs to,
   under the id's old and new holding key;
3. each touched series is rebuilt from all of its lots and movements (replay,
   timeline and flags cover its full history), and replaces its rows in the
   holdings fact; untouched series are kept as they are.

The result equals a full rebuild. Of the feeds only the arrivals and their syncs are
parsed, and of the stored tables only the buckets of touched customers are read and
written. An investment id and a movement belong to one customer, as the feeds have it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from holdwise.operators import holdings as H
from holdwise.operators import incremental as I
from holdwise.operators import lots as L
from holdwise.operators import marts as M
from holdwise.operators import movements as MV
from holdwise.operators.staging import stage_transactions
from holdwise.plans.build import Build
from holdwise.sources.buckets import changed_buckets, new_keys, read_buckets, replace_rows, upsert_buckets
from holdwise.sources.workspace import new_version_dir, read_version, write_version

SERIES = H.HOLDING_SERIES
CUSTOMER = ["party_id"]
ID = ["product_family", "investment_id"]


@dataclass(frozen=True)
class BuildState:
    """Current versions of a stored build: canonical lots and movements, and the holdings fact."""

    lots: str
    transactions: str
    fct_holdings: str


def build_state(raw_positions: DataFrame, raw_transactions: DataFrame) -> BuildState:
    """Run a full build and store the state an incremental refresh starts from."""
    spark, b = raw_positions.sparkSession, Build(raw_positions, raw_transactions)
    return BuildState(
        upsert_buckets(spark, None, b.lots, L.LOT_KEY, "state/canonical_lots", bucket_by=CUSTOMER),
        upsert_buckets(spark, None, b.canonical_transactions, MV.TXN_KEY, "state/canonical_transactions", bucket_by=CUSTOMER),
        replace_rows(spark, None, b.fct_holdings.select(*CUSTOMER), b.fct_holdings, "state/fct_holdings"),
    )


def refresh_touched_holdings(
    state: BuildState, raw_positions: DataFrame, raw_transactions: DataFrame, since
) -> tuple[BuildState, DataFrame]:
    """Upsert the arrivals' lots and movements and the touched holding series; returns the new state and fact."""
    spark = raw_positions.sparkSession
    arrived_lots = L.touched_lots(raw_positions, since)
    arrived_moves = MV.canonical_transactions(stage_transactions(I.new_arrivals(raw_transactions, since)))
    lots_version = upsert_buckets(spark, state.lots, arrived_lots, L.LOT_KEY, "state/canonical_lots", bucket_by=CUSTOMER)
    moves_version = upsert_buckets(
        spark, state.transactions, arrived_moves, MV.TXN_KEY, "state/canonical_transactions", bucket_by=CUSTOMER
    )
    touched_buckets = changed_buckets(spark, state.lots, lots_version) | changed_buckets(spark, state.transactions, moves_version)
    if not touched_buckets:
        return state, read_buckets(spark, state.fct_holdings)
    old_lots, lots = (read_buckets(spark, version, touched_buckets) for version in (state.lots, lots_version))
    old_moves, moves = (read_buckets(spark, version, touched_buckets) for version in (state.transactions, moves_version))

    changed_lots = new_keys(lots, old_lots, L.LOT_KEY)
    lots_then_and_now = old_lots.join(changed_lots, L.LOT_KEY, "left_semi").unionByName(lots.join(changed_lots, L.LOT_KEY, "left_semi"))
    ids = lots_then_and_now.select(*ID).distinct()
    changed_moves = new_keys(moves, old_moves, MV.TXN_KEY)
    keyed, keyed_before = MV.attach_holding_key(moves, lots), MV.attach_holding_key(old_moves, old_lots)
    touched = lots_then_and_now.select(*CUSTOMER, *SERIES)
    for movements in (keyed, keyed_before):
        for changed, key in ((ids, ID), (changed_moves, MV.TXN_KEY)):
            touched = touched.unionByName(movements.join(changed, key, "left_semi").select(*CUSTOMER, *SERIES))
    touched = read_version(spark, write_version(touched.distinct(), new_version_dir(spark, "state/touched_series")))

    survivors = MV.dedup_reissued(keyed.join(touched, SERIES, "left_semi"), lots)
    rebuilt = M.fct_holdings(H.build_holdings(lots.join(touched, SERIES, "left_semi"), survivors))
    customers = touched.select(*CUSTOMER).distinct()
    stored = read_buckets(spark, state.fct_holdings, touched_buckets).join(customers, CUSTOMER, "left_semi")
    rows = stored.join(touched, SERIES, "left_anti").unionByName(rebuilt)
    fct_version = replace_rows(spark, state.fct_holdings, customers, rows, "state/fct_holdings")
    return BuildState(lots_version, moves_version, fct_version), read_buckets(spark, fct_version)
