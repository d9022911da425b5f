"""Audit operators against brute-force versions on small made-up inputs."""

from pyspark.sql import functions as F

from holdwise.operators import audits as A
from holdwise.operators import quality as Q
from holdwise.plans.build import Build
from tests.feedrows import fund_balances, fund_detail, positions_df, transactions_df


def test_exact_percentiles_small_and_large_groups(spark):
    # made-up values: one group above the small-group bound, two small ones
    big = spark.range(0, 450_000).select(F.lit("big").alias("k"), ((F.col("id") * 7919) % 100003 / 7.0).alias("v"))
    small = spark.createDataFrame([("a", float(x)) for x in [5, 1, 3, 2, 4]] + [("b", 10.0)], "k string, v double")
    df = big.unionByName(small)
    got = {(r.k, r._p): r._q for r in A.exact_percentiles(df, "k", "v").collect()}
    expected = {
        (r.k, p): q
        for r in df.groupBy("k").agg(F.percentile("v", [0.5, 0.95]).alias("q")).collect()
        for p, q in zip((0.5, 0.95), r.q)
    }
    assert set(got) == set(expected)
    for k, q in expected.items():
        assert abs(got[k] - q) < 1e-9


def test_dependency_violations_and_fanout(spark):
    # made-up ids and names; "B " differs from "B" by a trailing space
    df = spark.createDataFrame(
        [("i1", "A"), ("i1", "A"), ("i2", "B"), ("i2", "B "), ("i3", None), ("i3", "C")],
        "institution_id string, institution_name string",
    )
    got = {(r.institution_id, r.institution_name): (r.n_rows, r.n_values) for r in A.dependency_violations(df, "institution_id", "institution_name").collect()}
    assert got == {("i2", "B"): (1, 2), ("i2", "B "): (1, 2)}
    parties = spark.createDataFrame([("p1", "a1"), ("p1", "a2"), ("p1", "a2"), ("p2", "a3")], "party_id string, account_id string")
    hist = {r.n_account_ids: r.n_party_ids for r in A.fanout_histogram(parties, "party_id", "account_id").collect()}
    assert hist == {2: 1, 1: 1}


def test_filter_by_flag_pattern_and_exact(spark):
    from holdwise.operators.quality import filter_by_flag

    rows = spark.createDataFrame(
        [("h1", ["isin_code:missing", "movements:incomplete"]), ("h2", ["holding:matured"]), ("h3", [])],
        "holding_key string, flags array<string>",
    )
    by_class = {r.holding_key: r.matched for r in filter_by_flag(rows, "%:missing").collect()}
    assert by_class == {"h1": ["isin_code:missing"]}
    exact = {r.holding_key: r.matched for r in filter_by_flag(rows, "holding:matured").collect()}
    assert exact == {"h2": ["holding:matured"]}
    assert filter_by_flag(rows, "holding_matured").count() == 1  # '_' matches any one character


def test_values_outside_their_enum(spark):
    rows = [("funds", "A", "X"), ("funds", "a ", "X"), ("funds", None, "Y"), ("bonds", "A", "Y"), ("bonds", "B", None), (None, "C", "Z")]
    staged = spark.createDataFrame(rows, "product_family string, kind string, side string")
    enums = [("kind", ("funds",), ("A",)), ("kind", ("bonds",), ("B",)), ("side", ("funds", "bonds", "none"), ("X",))]
    counts = {tuple(r) for r in Q.enum_counts(staged, enums).collect()}
    assert counts == {("funds", "kind", 3, 1), ("bonds", "kind", 2, 1), ("funds", "side", 3, 1), ("bonds", "side", 2, 1)}
    outside = {tuple(r) for r in Q.values_outside(staged, enums).collect()}
    assert outside == {("funds", "kind", "a ", 1), ("bonds", "kind", "A", 1), ("funds", "side", "Y", 1), ("bonds", "side", "Y", 1)}


def _lots(spark, lots):
    """A build over made-up fund lots: (sync day, account, id, tax id, quantity, gross)."""
    rows = []
    for day, account, lot, cnpj, quantity, gross in lots:
        where = {"account": account, "created": f"2026-02-{day:02}T00:00:00.000"}
        sync = f"{account}-{day}"
        rows += [fund_detail(sync, lot, cnpj, **where), fund_balances(sync, lot, quantity, gross, 10, **where)]
    return Build(positions_df(spark, rows), transactions_df(spark, []))


def test_decision_matrix_counts_each_defect(spark):
    fund = "12345678000195"
    pairs = {"same": ((5, 50), (5, 50)), "parts": ((5, 50), (7, 0)), "parts2": ((5, 50), (7, 70)), "zero": ((5, 50), (5, 0)), "both": ((5, 50), (5, 60))}
    lots = [(1, account, lot, fund, *values) for account, pair in pairs.items() for lot, values in zip(("a", "b"), pair)]
    lots += [(1, "blank", "a", None, 5, 50), (1, "swap", "a", fund, 5, 50), (2, "swap", "b", fund, 5, 50)]
    lots += [(day, "flap", "a", fund, 5, gross) for day, gross in ((1, 50), (2, 0), (3, 50))]
    b = _lots(spark, lots)
    found = {r.defect: r.occurrences for r in A.decision_matrix(b.lots, b.holding_rows).collect()}
    assert found == {
        "hard_duplicate": 1,
        "partition": 2,
        "partition_with_zero_lot": 1,
        "zero_copy": 1,
        "conflict": 1,
        "id_replaced": 1,
        "zero_flap": 1,
        "missing_identity": 1,
    }


def test_only_values_that_recover_are_restored(spark):
    fund = "12345678000195"
    lots = [(day, "flap", "a", fund, 5, gross) for day, gross in enumerate((50, 0, 0, 60), 1)]
    lots += [(day, "gone", "b", fund, 5, gross) for day, gross in enumerate((50, 0, 0), 1)]
    b = _lots(spark, lots)
    found = A.restore_values(b.lots, b.canonical_transactions, b.staged_detail).collect()
    assert sorted((r.record_id, r.snapshot_id, r.restored) for r in found) == [("a", "flap-2", "50.0"), ("a", "flap-3", "50.0")]
