"""Purged feeds hold what a build needs and nothing that a later delivery replaced. All rows are made up."""

from holdwise.operators import retention as R
from holdwise.plans.build import Build
from tests.feedrows import fund_balances, fund_detail, positions_df, transaction, transactions_df

DAY = "2026-02-{:02} 00:00:00.000000".format


def test_needed_positions(spark):
    fund = "12345678000195"
    old, new = fund_detail("s1", "a", fund, ingested=DAY(1)), fund_detail("s1", "a", "99999999000199", ingested=DAY(3))
    tied = [fund_balances("s1", "a", 5, gross, ingested=DAY(2)) for gross in (50, 60)]
    # the newest copy of b is cut off, so the one before it is needed too
    cut, readable, older = (fund_detail("s1", "b", fund, ingested=DAY(3))[:-1] + ('{"data": {',), *[fund_detail("s1", "b", fund, ingested=DAY(d)) for d in (2, 1)])
    unread = fund_balances("s1", "c", 1, 1)[:-1] + (None,)
    rows = [old, new, new, *tied, cut, readable, older, unread]
    raw = positions_df(spark, rows)
    kept = R.needed_positions(raw)
    expected = [new, *tied, cut, readable, unread]
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, expected))
    assert R.needed_positions(kept).count() == len(expected)

    no_moves = transactions_df(spark, [])
    report = R.pruning_report({"raw_positions": raw, "raw_transactions": no_moves}, {"raw_positions": kept, "raw_transactions": no_moves})
    assert [tuple(r) for r in report.collect()] == [("positions", "funds", 9, 1, 2, 6)]


def test_needed_transactions(spark):
    first = transaction("s1", "a", "t1", ingested=DAY(1))
    weekly = transaction("s2", "a", "t1", ingested=DAY(2), source="transactions-current")
    yearly = transaction("s2", "a", "t1", ingested=DAY(2))
    broken = [transaction("s1", "a", "", ingested=DAY(d), raw=raw) for d, raw in ((1, '{"transactionId": "t1"'), (1, "{}"), (2, None))]
    broken[-1] = broken[-1][:-1] + (None,)
    rows = [first, weekly, yearly, *broken, broken[0]]
    kept = R.needed_transactions(transactions_df(spark, rows))
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [weekly, *broken]))


def test_a_rebuild_from_purged_feeds_is_the_same(spark, data_root):
    positions, transactions = (spark.read.parquet(f"{data_root}/sf0.001/raw_{name}.parquet") for name in ("positions", "transactions"))
    before = Build(positions, transactions).published()
    left = R.needed_positions(positions)
    after = Build(left, R.needed_transactions(transactions)).published()
    for name, table in before.items():
        assert table.count() == after[name].count() and table.exceptAll(after[name]).count() == 0
