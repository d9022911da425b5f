"""Builds go live as a whole or not at all, and staging rules count what their own queries list."""

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from holdwise.operators import gates
from holdwise.operators import quality as Q
from holdwise.plans import audit_jobs, load_jobs, quality_jobs
from holdwise.plans.build import Build
from holdwise.sources import releases
from tests.feedrows import fund_balances, fund_detail, positions_df, transaction, transactions_df

TABLES = ("dim_holding", "fct_holdings", "fct_movements")


def feeds_of(spark, n_parties, price=10):
    positions, movements = [], []
    for k in range(n_parties):
        who = {"party": f"party-{k:02}", "account": f"acc-{k:02}"}
        positions += [fund_detail(f"s{k}", f"i{k}", "12345678000195", **who), fund_balances(f"s{k}", f"i{k}", 2, 2 * price, price, **who)]
        movements.append(transaction(f"s{k}", f"i{k}", f"t{k}", **who))
    return positions, movements


def build(spark, positions, movements):
    return Build(positions_df(spark, positions), transactions_df(spark, movements), materialize_staging=True)


def test_failed_builds_leave_the_live_release(spark):
    positions, movements = feeds_of(spark, 3)
    served = lambda: {n: spark.table(f"release_test.{n}").count() for n in TABLES}
    assert load_jobs.release_build(build(spark, positions, movements), "release_test").went_live
    assert served() == {"dim_holding": 1, "fct_holdings": 3, "fct_movements": 3}

    no_connection = [(*r[:4], None, *r[5:]) for r in positions[:1]] + positions[1:]
    restated = [*positions, fund_balances("s0", "i0", 3, 30, 10, party="party-00", account="acc-00")]
    for feed, failed in ((no_connection, ["envelope_null"]), (restated, ["grain_conflict"])):
        release = load_jobs.release_build(build(spark, feed, movements[:1]), "release_test")
        assert release.failed_rules == failed
        assert served() == {"dim_holding": 1, "fct_holdings": 3, "fct_movements": 3}

    # a row that is merely repeated is a warning
    release = load_jobs.release_build(build(spark, positions + positions[:1], movements[:1]), "release_test")
    assert release.went_live and served() == {"dim_holding": 1, "fct_holdings": 3, "fct_movements": 1}
    warned = spark.table("release_test_audit.build_checks").where("table = 'staging' AND failed").select("rule", "n_fail")
    assert {"grain_repeat": 1, "redelivery": 1}.items() <= {r.rule: r.n_fail for r in warned.collect()}.items()


def test_a_stop_before_the_switch_leaves_the_live_release_whole(spark, monkeypatch):
    positions, movements = feeds_of(spark, 2)
    load_jobs.release_build(build(spark, positions, movements), "stop_test")

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(releases, "publish", stop)
    with pytest.raises(KeyboardInterrupt):
        load_jobs.release_build(build(spark, positions[:2], movements[:1]), "stop_test")
    monkeypatch.undo()
    assert [spark.table(f"stop_test.{n}").count() for n in TABLES] == [1, 2, 2]
    load_jobs.release_build(build(spark, positions[:2], movements[:1]), "stop_test")
    assert [spark.table(f"stop_test.{n}").count() for n in TABLES] == [1, 1, 1]


def test_one_customer_lies_in_few_files(spark):
    positions, movements = feeds_of(spark, 40)
    release = load_jobs.release_build(build(spark, positions, movements), "cluster_test", file_bytes=2_000)
    for name in ("fct_holdings", "fct_movements"):
        files = glob.glob(release.locations[name] + "/*.parquet")
        holding = 0
        for file in files:
            meta = pq.ParquetFile(file).metadata
            column = meta.schema.to_arrow_schema().names.index("party_id")
            stats = [meta.row_group(g).column(column).statistics for g in range(meta.num_row_groups)]
            holding += any(s.min <= "party-17" <= s.max for s in stats)
        assert len(files) >= 5 and holding == 1


def test_broken_tables_are_not_published(spark):
    positions, movements = feeds_of(spark, 2)
    twice = build(spark, positions, movements).dim_holding
    with pytest.raises(Q.QualityGateError, match="grain_unique"):
        load_jobs.publish_table(twice.union(twice), "dim_holding", schema="broken_test")
    assert not spark.catalog.databaseExists("broken_test")


def test_staging_rules_count_what_their_queries_list(spark, data_root):
    base = f"{data_root}/sf0.01"
    counts = {r.rule: r.n_fail for r in quality_jobs.staging_quality_run(spark, base).collect()}
    total = lambda df, column: df.agg(F.sum(column)).first()[0] or 0
    grains = quality_jobs.grain_uniqueness_check(spark, base).cache()
    assert counts == {
        "envelope_null": total(quality_jobs.envelope_not_null_check(spark, base), "n_null"),
        "grain_conflict": grains.where("severity = 'error'").count(),
        "grain_repeat": grains.where("severity = 'warn'").count(),
        "redelivery": quality_jobs.redelivery_ledger(spark, base).count(),
        "date_order": quality_jobs.date_order_check(spark, base).count(),
        "valuation": quality_jobs.valuation_check(spark, base).count(),
        "format": total(quality_jobs.format_check(spark, base), "n_rows"),
        "placeholder": total(quality_jobs.placeholder_check(spark, base), "n_fail"),
        "required_empty": total(audit_jobs.null_profile(spark, base), "n_empty"),
        "accepted_values": total(quality_jobs.accepted_values_check(spark, base), "n_outside"),
    }
    assert counts["grain_repeat"] > 0 and counts["required_empty"] > 0
    ledger = {r.rule: r.n for r in spark.table("holdwise_audit.staging_ledger").groupBy("rule").agg(F.sum("n_fail").alias("n")).collect()}
    row_rules = ("date_order", "valuation", "format", "placeholder", "required_empty", "accepted_values")
    assert ledger == {rule: counts[rule] for rule in row_rules if counts[rule]}


def test_equal_content_is_told_from_different_content(spark):
    row = ("a", "b", None)
    rows = [row, row, ("ab", "", None), ("a", "b", "-"), ("a", None, "b")]
    df = spark.createDataFrame(rows, "x string, y string, z string")
    assert df.select(gates.content_digest(df)).distinct().count() == 4
