"""Admission, re-issued movements, replay and valuation rules over random made-up holdings.

Each rule is read plainly in Python and compared with the build over the same rows.
"""

import random
from collections import defaultdict
from itertools import combinations, groupby

import pytest

from holdwise.operators.audits import exact_percentiles, top_bad_values
from holdwise.operators.holdings import replay_quantity, resolve_quantity
from holdwise.plans.build import Build
from tests.feedrows import fund_balances, fund_detail, position, positions_df, transaction, transactions_df

FUNDS = ("12345678000195", "98765432000110")


def random_feeds(seed, n_accounts=120):
    """Lots as {(account, fund): [(id, quantity, gross)]} of one sync, movements as dicts, and both feeds' rows."""
    rng, lots, movements, positions, transactions = random.Random(seed), defaultdict(list), [], [], []
    for a in range(n_accounts):
        account, ids = f"account-{a}", []
        for k in range(rng.randint(1, 5)):
            fund, name = rng.choice(FUNDS[: rng.randint(1, 2)]), f"{a}-{k}"
            quantity, gross = rng.choice([None, 3, 3, 8]), rng.choice([-40, 0, 0, 60, 60, 75])
            lots[account, fund].append((name, quantity, gross))
            ids.append((name, fund))
            positions.append(fund_detail(f"sync-{a}", name, fund, account=account))
            positions.append(fund_balances(f"sync-{a}", name, quantity, gross, account=account))
        for k in range(rng.randint(0, 7)):
            name, fund = rng.choice(ids)
            m = {
                "id": f"move-{a}-{k}",
                "investment": name,
                "holding": (account, fund),
                "direction": rng.choice(["ENTRADA", "ENTRADA", "SAIDA", "entrada"]),
                "quantity": rng.choice([None, 2, 2, 9]),
                "date": rng.choice([None, "2026-01-05", "2026-01-05", "2026-01-20"]),
                "arrival": f"2026-02-01 00:{rng.randint(10, 12)}:00.000000",
            }
            movements.append(m)
            transactions.append(
                transaction(
                    f"sync-{a}", name, m["id"], movement=m["direction"], quantity=m["quantity"], date=m["date"], account=account, ingested=m["arrival"]
                )
            )
    return lots, movements, positions, transactions


def verdicts(members):
    """{id: verdict} of the lots that share a key in one sync and account."""
    quantities = {q for _, q, _ in members if q is not None}
    amounts = {g for _, _, g in members}
    if len(members) == 1 or len(quantities) > 1:
        return {name: "admit" for name, _, _ in members}
    if len(amounts) == 1:
        first = min(name for name, _, _ in members)
        return {name: "admit" if name == first else "reject_duplicate" for name, _, _ in members}
    pair = len(members) == 2 and sum(g > 0 for _, _, g in members) == 1
    return {
        name: ("reject_zero_duplicate" if g == 0 else "admit") if pair and (q or 0) > 0 else "quarantine" for name, q, g in members
    }


def surviving(movements, lots):
    """{movement id: whether it stands for re-issued twins}."""
    apart = set()
    for members in lots.values():
        admitted = [(name, g) for name, _, g in members if verdicts(members)[name] == "admit"]
        apart |= {frozenset((a, b)) for (a, x), (b, y) in combinations(admitted, 2) if x != y}
    events = defaultdict(list)
    for m in movements:
        events[m["holding"], m["direction"], m["quantity"], m["date"]].append(m)
    kept = {}
    for twins in events.values():
        ids = {m["investment"] for m in twins}
        reissued = len(ids) > 1 and not any(frozenset(p) in apart for p in combinations(ids, 2))
        first = min(twins, key=lambda m: (m["arrival"], m["investment"]))["investment"]
        kept |= {m["id"]: reissued for m in twins if not reissued or m["investment"] == first}
    return kept


def replayed(movements):
    """Final quantity, least running total by day, and receipts with a quantity."""
    far = lambda m: m["date"] or ("9999-12-31" if m["direction"] == "SAIDA" else "1970-01-01")
    total, least = 0, None
    for _, day in groupby(sorted(movements, key=far), key=far):
        total += sum((m["quantity"] or 0) * (1 if m["direction"] == "ENTRADA" else -1) for m in day)
        least = total if least is None else min(least, total)
    return total, least, sum(m["quantity"] is not None for m in movements)


@pytest.mark.parametrize("seed", [11, 12])
def test_build_follows_the_rules(spark, seed):
    lots, movements, positions, transactions = random_feeds(seed)
    build = Build(positions_df(spark, positions), transactions_df(spark, transactions))

    expected = {name: v for members in lots.values() for name, v in verdicts(members).items()}
    assert len(set(expected.values())) == 4
    assert {r.investment_id: r.admission for r in build.lots.select("investment_id", "admission").collect()} == expected

    kept = surviving(movements, lots)
    assert any(kept.values()) and len(kept) < len(movements)
    found = build.movements.select("transaction_id", "reissued", "account_id", "holding_key").collect()
    assert {r.transaction_id: r.reissued for r in found} == kept

    holding = {m["id"]: m["holding"] for m in movements}
    key_of = {(r.account_id, r.holding_key): holding[r.transaction_id] for r in found}
    by_holding = defaultdict(list)
    for m in movements:
        if m["id"] in kept:
            by_holding[m["holding"]].append(m)
    totals = replay_quantity(build.movements).collect()
    assert {key_of[r.account_id, r.holding_key]: (r.quantity_derived, r.min_running_total, r.n_qty_receipts) for r in totals} == {
        h: replayed(ms) for h, ms in by_holding.items()
    }


def test_published_quantity_prefers_replay_then_price(spark):
    """A complete replay wins; an incomplete one gives way to gross by price where these disagree, else to the report."""
    rows = [(1, 6.0, ["x:y"]), (2, None, []), (3, 6.0, ["movements:incomplete"]), (4, 6.0, ["gross:not_quantity_times_price", "movements:incomplete"])]
    df = spark.createDataFrame(
        [(k, 12.0, 4.0, d, 36.0, f) for k, d, f in rows],
        "k int, quantity double, unit_price double, quantity_derived double, gross_amount double, flags array<string>",
    )
    assert {r.k: r.quantity_resolved for r in resolve_quantity(df).collect()} == {1: 6.0, 2: 12.0, 3: 12.0, 4: 9.0}


def test_net_may_exceed_gross_by_one_cent(spark):
    # 0.06 + 0.01 is less than 0.07 in binary floating point
    def balances(name, net):
        amount = {"amount": "0.06", "currency": "BRL"}
        data = {"referenceDate": "2026-02-01", "grossAmount": amount, "netAmount": {**amount, "amount": net}, "quotaQuantity": "1"}
        return position("sync", name, "balances", data)

    build = Build(positions_df(spark, [balances("a", "0.07"), balances("b", "0.08")]), transactions_df(spark, []))
    flags = {r.investment_id: "net:above_gross" in r.lot_flags for r in build.lots.collect()}
    assert flags == {"a": False, "b": True}


def test_absent_values_are_not_malformed(spark):
    rows = [position("s", "1", "detail", {"isinCode": "bad", "dueDate": None}), position("s", "2", "detail", {"dueDate": "31/12/2026"})]
    found = {(r.field, r.value) for r in top_bad_values(positions_df(spark, rows)).collect()}
    assert found == {("isin_code", "bad"), ("dueDate", "31/12/2026")}


def test_exact_percentiles_with_heavy_ties(spark):
    rng = random.Random(5)
    values = {"tied": [7.0] * 900 + [1.0] * 50 + [9.5] * 60, "mixed": [rng.random() for _ in range(777)], "one": [4.0], "two": [1.0, 2.0]}
    df = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k string, v double")

    def plain(vs, p):
        vs, at = sorted(vs), p * (len(vs) - 1)
        return vs[int(at)] + (at - int(at)) * (vs[min(int(at) + 1, len(vs) - 1)] - vs[int(at)])

    found = {(r["k"], r["_p"]): r["_q"] for r in exact_percentiles(df, "k", "v").collect()}
    assert found == {(k, p): pytest.approx(plain(vs, p)) for k, vs in values.items() for p in (0.5, 0.95)}


def test_lots_are_shuffled_once_for_sums_and_series(spark, capsys):
    build = Build(positions_df(spark, [fund_detail("s1", "a", "1"), fund_balances("s1", "a", 5, 50)]), transactions_df(spark, []))
    build.holding_rows.explain()
    assert "hashpartitioning(snapshot_id" not in capsys.readouterr().out
