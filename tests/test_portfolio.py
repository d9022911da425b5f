"""Reports over holdings and movements, on small made-up rows."""

from datetime import date, datetime
from decimal import Decimal

from holdwise.operators.portfolio import month_ends, portfolio_exposure, portfolio_returns, position_gains, quarantine_triage, tax_statement
from holdwise.plans.build import Build
from tests.feedrows import positions_df, transaction, transactions_df


def test_month_ends():
    assert month_ends(date(2025, 12, 31), date(2026, 2, 27)) == [date(2025, 12, 31), date(2026, 1, 31)]
    assert month_ends(date(2026, 3, 1), date(2026, 3, 30)) == []


def test_exposure_takes_the_latest_sync_of_each_month_end(spark):
    fct = spark.createDataFrame(
        [
            ("p1", "a1", "s1", datetime(2026, 4, 3), "k1", Decimal(10)),
            ("p1", "a1", "s1", datetime(2026, 4, 3), "k2", None),
            ("p1", "a1", "s2", datetime(2026, 5, 31, 23), "k1", Decimal(20)),
            ("p1", "a1", "s3", datetime(2026, 6, 1), "k1", Decimal(30)),
            ("p2", "a2", "s4", datetime(2026, 6, 9), "k2", None),
        ],
        "party_id string, account_id string, snapshot_id string, snapshot_created_at timestamp_ntz, holding_key string, gross_amount_reported decimal(38,10)",
    ).selectExpr("*", "'treasury' AS product_family", "'i' AS institution_id", "'BRL' AS currency")
    dim = spark.createDataFrame([("treasury", "k1", "IPCA")], "product_family string, holding_key string, indexer string")
    found = portfolio_exposure(fct, dim, date(2026, 4, 1), date(2026, 6, 30)).collect()
    assert {(r.as_of.month, r.indexer): (r.n_parties, r.n_holdings, r.gross_amount) for r in found} == {
        (4, "IPCA"): (1, 1, 10),
        (4, None): (1, 1, None),
        (5, "IPCA"): (1, 1, 20),
        (6, "IPCA"): (1, 1, 30),
        (6, None): (1, 1, None),
    }


def test_tax_statement_reads_both_taxes(spark):
    taxed = '{"transactionId": "%s", "type": "SAIDA", "transactionConversionDate": "%s", "incomeTax": {"amount": "1.5"}, "financialTransactionTax": {"amount": %s}}'
    rows = [
        transaction("s", "x", "t1", raw=taxed % ("t1", "2025-12-31", '"0.25"')),
        transaction("s", "x", "t2", raw=taxed % ("t2", "2025-01-01", "null")),
        transaction("s", "x", "t3", raw=taxed % ("t3", "1970-01-01", "null")),
    ]
    build = Build(positions_df(spark, []), transactions_df(spark, rows))
    found = {r.year: (r.n_movements, r.income_tax, r.transaction_tax, r.gross_amount) for r in tax_statement(build.movements).collect()}
    assert found == {2025: (2, 3, Decimal("0.25"), None), None: (1, Decimal("1.5"), None, None)}


def test_quarantined_lots_and_the_next_sync(spark):
    began = {"s1": datetime(2026, 1, 10), "s2": datetime(2026, 1, 20), "s3": datetime(2026, 1, 30)}
    rows = [
        ("s1", "k", "b", 5, "quarantine"),
        ("s1", "k", "a", None, "quarantine"),
        ("s2", "k", "a", None, "quarantine"),
        ("s2", "k", "b", 7, "quarantine"),
        ("s3", "k", "b", 7, "admit"),
        ("s2", "gone", "c", 1, "quarantine"),
        ("s3", "late", "d", 1, "quarantine"),
    ]
    lots = spark.createDataFrame(
        [("funds", "acc", s, began[s], k, i, None if g is None else Decimal(g), v) for s, k, i, g, v in rows],
        "product_family string, account_id string, snapshot_id string, snapshot_created_at timestamp_ntz, natural_key string, investment_id string, gross_amount decimal(25,10), admission string",
    )
    days = [(date(2025, 1, 1), "SAIDA"), (date(2026, 1, 10), "SAIDA"), (date(2026, 1, 20), "SAIDA"), (date(2026, 1, 15), "ENTRADA"), (None, "SAIDA")]
    movements = spark.createDataFrame(
        [("funds", "acc", "k", m, d) for d, m in days],
        "product_family string, account_id string, holding_key string, movement_type string, transaction_date date",
    )
    found = quarantine_triage(lots, movements).collect()
    assert {(r.snapshot_id, r.natural_key): (r.investment_ids, r.gross_amounts, r.n_exits, r.next_outcome, r.moved_ids) for r in found} == {
        ("s1", "k"): (["a", "b"], [None, 5], 2, "quarantined", ["b"]),
        ("s2", "k"): (["a", "b"], [None, 7], 1, "resolved", []),
        ("s2", "gone"): (["c"], [1], 0, "gone", []),
        ("s3", "late"): (["d"], [1], 0, "pending", []),
    }


def test_position_gains(spark):
    schema = "party_id string, account_id string, product_family string, holding_key string, snapshot_id string, snapshot_created_at timestamp_ntz, admission string, quantity decimal(25,10), purchase_unit_price decimal(25,10), gross_amount decimal(25,10), income_tax decimal(25,10), blocked_amount decimal(25,10)"
    row = lambda sync, key, verdict, *amounts: ("p", "a", "bank_fixed_incomes", key, sync, datetime(2026, 5, int(sync)), verdict, *[None if x is None else Decimal(x) for x in amounts])
    rows = [
        row("1", "k1", "admit", 9, 9, 900, 9, 9),  # an earlier sync
        row("2", "k1", "admit", 10, 5, 40, 1, None),  # a loss
        row("2", "k1", "admit", 10, None, 70, 2, None),  # its cost is unknown: no gain from it
        row("2", "k1", "quarantine", 10, 5, 500, 50, 50),
        row("2", "k2", "admit", None, 5, 70, None, 3),
    ]
    found = {r.holding_key: tuple(r)[4:] for r in position_gains(spark.createDataFrame(rows, schema)).collect()}
    assert found == {"k1": (50.0, -10.0, 3.0, None), "k2": (None, None, None, 3.0)}


def test_returns_follow_prices_not_amounts(spark):
    schema = "party_id string, account_id string, product_family string, holding_key string, snapshot_id string, snapshot_created_at timestamp_ntz, unit_price decimal(38,10), gross_amount_reported decimal(38,10), currency string, data_quality_flags array<string>"
    row = lambda key, when, price, gross, currency="BRL", flags=(): ("p", "a", "funds", key, when.isoformat(), when, None if price is None else Decimal(price), Decimal(gross), currency, list(flags))
    rows = [
        row("k1", datetime(2026, 3, 5), 10, 100),
        row("k1", datetime(2026, 3, 9), 50, 900, flags=["gross:not_quantity_times_price"]),
        row("k1", datetime(2026, 5, 1), 11, 500),  # bought more; the start lies two months back
        row("k1", datetime(2026, 5, 30), 12, 600),
        row("k2", datetime(2026, 5, 2), 4, 300),
        row("k2", datetime(2026, 5, 3), 2, 150, "USD"),
        row("k2", datetime(2026, 5, 4), None, 150),
        row("k3", datetime(2026, 5, 4), 1, 1),  # seen once
        row("k4", datetime(2026, 5, 4), 1, 7, None),
        row("k4", datetime(2026, 5, 5), 1, 0),
        row("k4", datetime(2026, 5, 6), 2, 9),
    ]
    found = {(r.month, r.currency): (r.n_holdings, r.start_amount, round(r.growth, 9)) for r in portfolio_returns(spark.createDataFrame(rows, schema)).collect()}
    assert found == {(date(2026, 5, 1), "BRL"): (2, 400, 0.675), (date(2026, 5, 1), None): (1, 7, 2.0)}
