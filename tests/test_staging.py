"""Staged rows of odd payloads: one row for each delivery, read field by field. All payloads are made up for the test."""

import json
from datetime import date, datetime
from decimal import Decimal

from holdwise.operators.staging import stage_balances, stage_detail, stage_transactions
from tests.feedrows import money, position, positions_df, transaction, transactions_df


def by_id(df, key="investment_id"):
    return {r[key]: r for r in df.collect()}


def test_detail_is_typed_but_not_repaired(spark):
    data = {"isinCode": " br1 ", "issuerInstitutionCnpjNumber": 12345678000195, "issueDate": "0001-01-01", "dueDate": "2027-02-30"}
    data["remuneration"] = {"indexer": "IPC-A", "preFixedRate": "1.2345678"}
    rows = [
        position("s", "whole", "detail", data, family="BANK_FIXED_INCOMES"),
        position("s", "cut", "detail", json.dumps({"data": data})[:-9]),
        position("s", "twice", "detail", '{"data": {"isinCode": "A"}, "data": {"isinCode": "B"}}'),
        position("s", "other", "detail", '{"data": "text", "meta": [1]}'),
        position("s", "other-half", "balances", data),
    ]
    staged = stage_detail(positions_df(spark, rows + rows[:1]))
    assert staged.count() == 5
    found = by_id(staged)
    assert {k: r.payload_valid for k, r in found.items()} == {"whole": True, "cut": False, "twice": False, "other": True}
    whole = found["whole"]
    assert (whole.product_family, whole.isin_code, whole.issuer_cnpj, whole.indexer) == ("bank_fixed_incomes", " br1 ", "12345678000195", "IPC-A")
    assert (whole.issue_date, whole.due_date, whole.pre_fixed_rate) == (date(1, 1, 1), None, Decimal("1.234568"))
    assert whole.ingested_at == datetime(2026, 2, 1, 0, 10)
    assert all(found[k].isin_code is None for k in ("cut", "twice", "other"))


def test_balances_of_each_family_share_their_columns(spark):
    fund = {"quotaQuantity": 2.5, "quantity": "9", "quotaGrossPriceValue": {"amount": 4}, "incomeTaxProvision": money("0.1"), "referenceDate": "2026-02-01"}
    bond = {"quantity": "3", "updatedUnitPrice": money("1e1"), "grossAmount": money("n/a", "USD"), "referenceDateTime": "2026-02-03T23:59:59Z"}
    share = {"quantity": "5", "closingPrice": money(30), "netAmount": money("0.00000000005")}
    rows = [
        position("s", "fund", "balances", fund),
        position("s", "bond", "balances", bond, family="TREASURE_TITLES"),
        *[
            position("s", f"share-{factor}", "balances", share | {"priceFactor": factor}, family="VARIABLE_INCOMES")
            for factor in (None, "0", "10")
        ],
    ]
    found = by_id(stage_balances(positions_df(spark, rows)))
    assert (found["fund"].quantity, found["fund"].unit_price, found["fund"].income_tax) == (Decimal("2.5"), 4.0, Decimal("0.1"))
    bond_row = found["bond"]
    assert (bond_row.quantity, bond_row.unit_price, bond_row.gross_amount, bond_row.currency) == (3, 10.0, None, "USD")
    assert (found["fund"].reference_date, bond_row.reference_date) == (date(2026, 2, 1), date(2026, 2, 3))
    assert [found[f"share-{factor}"].unit_price for factor in (None, "0", "10")] == [30.0, None, 3.0]
    assert found["share-10"].net_amount == Decimal("0.0000000001")  # half up at ten digits


def test_movements_of_each_family_share_their_columns(spark):
    share = {"transactionId": "v", "type": "entrada", "transactionDate": "1970-01-01", "transactionValue": money("7.5", "USD"), "transactionNetValue": money(7)}
    rows = [
        transaction("s", "a", "f", quantity="1.5", date="2026-01-10"),
        transaction("s", "b", "v", family="VARIABLE_INCOMES", raw=json.dumps(share)),
        transaction("s", "c", "x", raw='{"transactionId": "x", "type": "SA'),
        transaction("s", "d", "y", raw='{"transactionId": "y", "transactionId": "z"}'),
    ]
    found = by_id(stage_transactions(transactions_df(spark, rows)))
    a, b = found["a"], found["b"]
    assert (a.quantity, a.gross_amount, a.net_amount, a.transaction_date) == (Decimal("1.5"), 100, 100, date(2026, 1, 10))
    assert (b.movement_type, b.gross_amount, b.net_amount, b.currency, b.transaction_date) == ("entrada", Decimal("7.5"), None, "USD", date(1970, 1, 1))
    assert [(found[k].payload_valid, found[k].transaction_id) for k in "cd"] == [(False, None)] * 2
