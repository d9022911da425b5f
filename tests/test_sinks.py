"""Sinks: clustered compaction, customer CSV export and erasure, on small made-up rows."""

import csv
import glob
import os

from pyspark.sql import functions as F

from holdwise.plans.build import Build
from holdwise.plans.load_jobs import erase_from_build, purge_erased_parties, write_build
from holdwise.sources import sinks
from holdwise.sources.workspace import work_root
from tests.feedrows import fund_balances, fund_detail, positions_df, transaction, transactions_df


def _rows(n_parties=6, per_party=40):
    rows = []
    for p in range(n_parties):
        for i in range(per_party):
            rows.append(
                fund_balances(
                    f"s{p}-{i % 4}",
                    f"inv{p}-{i}",
                    10,
                    100 + i,
                    party=f"party-{p:02d}",
                    account=f"acc-{p}",
                    created=f"2026-02-0{1 + i % 4}T00:00:00.000",
                )
            )
    return rows


def test_compaction_keeps_rows_and_clusters_by_party(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    df = positions_df(spark, _rows())
    df = df.unionByName(df.limit(5))  # repeated rows must stay repeated
    df.repartition(7).write.parquet(src)
    landed = spark.read.parquet(src)
    out = sinks.compact(landed, "holdwise_test.compacted", target_bytes=4096)
    cols = landed.columns
    assert sorted(map(tuple, out.select(*cols).collect())) == sorted(map(tuple, landed.select(*cols).collect()))
    files = out.inputFiles()
    assert len(files) > 1
    ranges = []
    for f in files:
        part = spark.read.parquet(f).select("party_id", "snapshot_created_at", "snapshot_id").collect()
        keys = [tuple(r) for r in part]
        assert keys == sorted(keys)
        ranges.append((keys[0][0], keys[-1][0]))
    ranges.sort()
    for (lo1, hi1), (lo2, hi2) in zip(ranges, ranges[1:]):
        assert hi1 <= lo2


def test_export_writes_one_csv_per_party_with_null_text(spark, scratch_dir):
    report = spark.createDataFrame(
        [("p1", "b", 2.0, ["x", "y"]), ("p1", "a", None, []), ("p2", "c", 1.0, ["z"])],
        "party_id string, holding_key string, gross_amount double, flags array<string>",
    )
    parties = spark.createDataFrame([("p1",), ("p3",)], "party_id string")
    loc = os.path.join(scratch_dir, "export")
    status = {r.party_id: r for r in sinks.export_parties(report, parties, loc, [F.col("holding_key")]).collect()}
    assert status["p1"].status == "written" and status["p1"].n_rows == 2
    assert status["p3"].status == "failed" and status["p3"].n_rows == 0
    assert not glob.glob(os.path.join(loc, "party_id=p2"))
    (path,) = glob.glob(os.path.join(loc, "party_id=p1", "*.csv"))
    with open(path, newline="") as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == ["holding_key", "gross_amount", "flags"]
    assert rows[1] == ["a", "NULL", "[]"]
    assert rows[2] == ["b", "2.0", "[x, y]"]


def test_erase_is_idempotent_and_matches_loosely_named_requests(spark):
    feed = positions_df(spark, _rows(n_parties=3, per_party=3))
    # made-up requests: padded, upper-case ids and kinds; an unknown party erases nothing
    requests = spark.createDataFrame(
        [(1, "  PARTY-01 ", " ERASE", None), (2, "party-01", "erase", None), (3, "nobody", "erase", None), (4, "party-02", "export", None)],
        "request_id long, party_id string, request_kind string, requested_at timestamp_ntz",
    )
    erased = sinks.erased_parties(requests)
    once = sinks.without_parties(feed, erased)
    twice = sinks.without_parties(once, erased)
    assert {r.party_id for r in once.select("party_id").distinct().collect()} == {"party-00", "party-02"}
    assert once.count() == 6 and twice.count() == 6


def test_failed_export_keeps_the_earlier_file(spark):
    def record(rows):
        exports = spark.createDataFrame(rows, "party_id string, n_rows long, status string, report string, location string")
        return {r.party_id: r.location for r in sinks.record_exports(exports, "holdwise_test.current_files").collect()}

    assert record([("p1", 2, "written", "holdings", "first"), ("p2", 0, "failed", "holdings", "first")]) == {"p1": "first", "p2": None}
    assert record([("p1", 0, "failed", "holdings", "second"), ("p2", 1, "written", "holdings", "second")]) == {"p1": "first", "p2": "second"}


def test_erasure_reaches_published_tables(spark):
    positions, movements = [], []
    for k, fund in enumerate(("12345678000195", "98765432000110")):
        who = {"party": f"party-{k}", "account": f"acc-{k}"}
        positions += [fund_detail(f"s{k}", f"i{k}", fund, **who), fund_balances(f"s{k}", f"i{k}", 2, 10, **who)]
        movements.append(transaction(f"s{k}", f"i{k}", f"t{k}", **who))
    feed, moves = positions_df(spark, positions), transactions_df(spark, movements)
    write_build(Build(feed, moves, materialize_staging=True), schema="erase_test")
    assert spark.table("erase_test.dim_holding").count() == 2
    erased = sinks.erased_parties(spark.createDataFrame([("PARTY-0 ", "erase")], "party_id string, request_kind string"))
    erase_from_build(erased, Build(sinks.without_parties(feed, erased), sinks.without_parties(moves, erased)), "erase_test")
    for table in ("fct_holdings", "fct_movements"):
        assert [r.party_id for r in spark.table(f"erase_test.{table}").collect()] == ["party-1"]
    assert [r.fund_cnpj for r in spark.table("erase_test.dim_holding").collect()] == ["98765432000110"]


def test_purged_parties_leave_no_row_behind(spark, scratch_dir):
    positions, movements = [], []
    for k, fund in enumerate(("12345678000195", "98765432000110", "98765432000110")):
        who = {"party": f"party-{k}", "account": f"acc-{k}"}
        positions += [fund_detail(f"s{k}", f"i{k}", fund, **who), fund_balances(f"s{k}", f"i{k}", 2, 10, **who)]
        movements.append(transaction(f"s{k}", f"i{k}", f"t{k}", **who))
    positions_df(spark, positions + positions[:1]).write.parquet(f"{scratch_dir}/raw_positions.parquet")
    transactions_df(spark, movements).write.parquet(f"{scratch_dir}/raw_transactions.parquet")
    # made-up requests
    requests = [(1, " PARTY-0", "Erase "), (2, "party-0", "erase"), (3, "nobody", "erase"), (4, "party-1", "export")]
    spark.createDataFrame(requests, "request_id long, party_id string, request_kind string").selectExpr(
        "*", "timestamp_ntz'2026-06-01 00:00:00' + make_dt_interval(request_id) AS requested_at", "'' AS note"
    ).write.parquet(f"{scratch_dir}/party_requests.parquet")
    receipts = {r.party_key: (r.n_requests, r.first_requested_at.day, r.n_positions, r.n_transactions, r.n_left) for r in purge_erased_parties(spark, scratch_dir, "purge_test").collect()}
    assert receipts == {"party-0": (2, 2, 3, 1, 0), "nobody": (1, 4, 0, 0, 0)}
    for table in ("raw.raw_positions", "raw.raw_transactions", "canonical.canonical_lots", "canonical.movements"):
        assert {r.party_id for r in spark.table(f"purge_test_{table}").select("party_id").collect()} == {"party-1", "party-2"}
    assert {r.party_id for r in spark.table("purge_test.fct_holdings").collect()} == {"party-1", "party-2"}
    assert [r.fund_cnpj for r in spark.table("purge_test.dim_holding").collect()] == ["98765432000110"]
    root = work_root(spark).removeprefix("file:")
    for folder, _, files in os.walk(root):
        if "purge_test" in folder and any(f.endswith(".parquet") for f in files):
            assert b"party-0" not in b"".join(open(os.path.join(folder, f), "rb").read() for f in files if "receipts" not in folder)
