"""Builders of small raw feed rows for tests. All ids, amounts and names are made up for the tests."""

from __future__ import annotations

import json

from holdwise.sources.feeds import POSITIONS_SCHEMA, TRANSACTIONS_SCHEMA


def money(amount, currency="BRL"):
    return None if amount is None else {"amount": str(amount), "currency": currency}


def position(
    snapshot,
    investment,
    kind,
    data,
    *,
    account="acc-1",
    family="FUNDS",
    created="2026-02-01T00:00:00.000",
    ingested="2026-02-01 00:10:00.000000",
    party="party-1",
    institution="inst-1",
):
    payload = data if isinstance(data, str) else json.dumps({"data": data, "meta": {}, "links": {}})
    return (
        institution,
        "Institution One",
        party,
        account,
        f"conn-{account}",
        snapshot,
        created,
        investment,
        family,
        f"s3://landing.invalid/{snapshot}/{investment}-{kind}.json",
        ingested,
        kind,
        payload,
    )


def fund_detail(snapshot, investment, cnpj, **kw):
    data = {"name": f"Fund {cnpj}", "cnpjNumber": cnpj, "isinCode": "BRFUNDCTF001"}
    return position(snapshot, investment, "detail", data, **kw)


def fund_balances(snapshot, investment, quantity, gross, price=None, **kw):
    data = {
        "referenceDate": "2026-02-01",
        "grossAmount": money(gross),
        "netAmount": money(gross),
        "quotaQuantity": None if quantity is None else str(quantity),
        "quotaGrossPriceValue": money(price),
    }
    return position(snapshot, investment, "balances", data, **kw)


def transaction(
    snapshot,
    investment,
    txn_id,
    *,
    movement="ENTRADA",
    quantity=10,
    gross=100,
    date="2026-01-10",
    ttype="APLICACAO",
    family="FUNDS",
    account="acc-1",
    ingested="2026-02-01 00:20:00.000000",
    created="2026-02-01T00:00:00.000",
    source="transactions",
    party="party-1",
    raw=None,
):
    body = {
        "type": movement,
        "transactionType": ttype,
        "transactionTypeAdditionalInfo": None,
        "transactionId": txn_id,
        "transactionGrossValue": money(gross),
        "transactionNetValue": money(gross),
    }
    if family == "FUNDS":
        body["transactionConversionDate"] = date
        body["transactionQuotaQuantity"] = None if quantity is None else str(quantity)
    else:
        body["transactionDate"] = date
        body["transactionQuantity"] = None if quantity is None else str(quantity)
    payload = raw if raw is not None else json.dumps(body)
    return (
        "inst-1",
        "Institution One",
        party,
        account,
        f"conn-{account}",
        snapshot,
        created,
        investment,
        family,
        f"s3://landing.invalid/{snapshot}/transactions-p1.json",
        ingested,
        source,
        "1",
        "2025-02-01/2026-02-01",
        payload,
    )


def positions_df(spark, rows):
    return spark.createDataFrame(rows, POSITIONS_SCHEMA)


def transactions_df(spark, rows):
    return spark.createDataFrame(rows, TRANSACTIONS_SCHEMA)
