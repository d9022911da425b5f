"""Canonical transaction selection."""

from holdwise.plans.build import Build
from tests.feedrows import positions_df, transaction, transactions_df


def test_canonical_keeps_newest_copy(spark):
    rows = [
        transaction("s1", "x1", "t1", quantity=5, ingested="2026-02-01 00:00:00.000000"),
        transaction("s2", "x1", "t1", quantity=6, ingested="2026-02-02 00:00:00.000000"),
        # a tie on arrival and sync: the 7-day endpoint wins
        transaction("s2", "x1", "t1", quantity=7, ingested="2026-02-02 00:00:00.000000", source="transactions-current"),
        # placeholder date becomes NULL
        transaction("s1", "x2", "t2", date="1970-01-01"),
        # invalid JSON never reaches the canonical table (made-up truncated payload)
        transaction("s1", "x3", "t3", raw='{"transactionId": "t3", "type": "ENTR'),
    ]
    b = Build(positions_df(spark, []), transactions_df(spark, rows))
    got = {r.transaction_id: r for r in b.canonical_transactions.collect()}
    assert set(got) == {"t1", "t2"}
    assert float(got["t1"].quantity) == 7 and got["t1"].payload_source == "transactions-current"
    assert got["t2"].transaction_date is None
    assert str(got["t2"].staged_transaction_date) == "1970-01-01"
