"""Holding rows, the dimension and both customer reports, worked out plainly in Python from the lots and movements of a messy feed."""

from collections import defaultdict
from itertools import groupby

import pytest

from holdwise.operators import marts as M
from holdwise.plans.build import Build
from holdwise.sources.feeds import raw_positions, raw_transactions

ROW = ("snapshot_id", "account_id", "product_family", "holding_key")
SERIES = ROW[1:]


def key_of(row, columns=ROW):
    return tuple(row[c] for c in columns)


@pytest.fixture(scope="module")
def build(spark, data_root):
    return Build(raw_positions(spark, f"{data_root}/odd"), raw_transactions(spark, f"{data_root}/odd"))


@pytest.fixture(scope="module")
def admitted(build):
    return [r for r in build.lots.collect() if r.admission == "admit"]


@pytest.fixture(scope="module")
def rows(build):
    return build.holding_rows.collect()


def test_lots_add_up_to_holding_rows(admitted, rows):
    members = defaultdict(list)
    for lot in admitted:
        members[key_of(lot)].append(lot)
    assert len(rows) == len(members) > 100
    total = lambda lots, c: sum(values) if (values := [x[c] for x in lots if x[c] is not None]) else None
    for row in rows:
        lots = members[key_of(row)]
        assert [row[c] for c in ("quantity", "gross_amount", "net_amount")] == [total(lots, c) for c in ("quantity", "gross_amount", "net_amount")]
        assert row.investment_ids == sorted(x.investment_id for x in lots) and row.n_investment_ids == len(lots)
        assert row.has_zero_lot == any(not x.gross_amount for x in lots)
        assert row.due_date == max((x.due_date for x in lots if x.due_date), default=None)
        priced = [(float(x.quantity), x.unit_price) for x in lots if x.quantity is not None and x.unit_price is not None]
        prices = [x.unit_price for x in lots if x.unit_price is not None]
        if weight := sum(q for q, _ in priced):
            assert row.unit_price == pytest.approx(sum(q * p for q, p in priced) / weight, abs=1e-9)
        else:
            assert row.unit_price == (pytest.approx(sum(prices) / len(prices)) if prices else None)


def test_neighbours_and_flags(admitted, rows):
    lot_flags = defaultdict(set)
    for lot in admitted:
        lot_flags[key_of(lot)] |= set(lot.lot_flags)
    series = lambda r: tuple(map(str, key_of(r, SERIES)))
    raised = set()
    for _, group in groupby(sorted(rows, key=lambda r: (series(r), r.snapshot_created_at, r.snapshot_id)), series):
        line = list(group)
        for before, row, after in zip([None, *line], line, [*line[1:], None]):
            value = lambda neighbour, c: neighbour and neighbour[c]
            assert (row.prev_gross, row.next_gross) == (value(before, "gross_amount"), value(after, "gross_amount"))
            assert (row.prev_quantity, row.next_quantity) == (value(before, "quantity"), value(after, "quantity"))
            now, earlier = set(row.investment_ids), set(before.investment_ids if before else row.investment_ids)
            assert (row.ids_arrived, row.ids_departed) == (bool(now - earlier), bool(earlier - now))
            flat = row.quantity is not None and row.quantity == row.prev_quantity == row.next_quantity
            signals = {
                "investment_id:multiple": len(row.investment_ids) > 1,
                "lot:zero_kept": len(row.investment_ids) > 1 and row.has_zero_lot,
                "gross:zero_transient": row.gross_amount == 0 and (row.prev_gross or 0) > 0 and (row.next_gross or 0) > 0 and flat,
                "investment_id:replaced": row.ids_arrived and row.ids_departed,
                "movements:incomplete": row.incomplete,
                "quantity_reported:stale": row.stale,
                "holding:matured": bool(row.due_date and row.reference_date and row.due_date < row.reference_date and (row.gross_amount or 0) > 0),
            }
            own = {name for name, holds in signals.items() if holds}
            raised |= own
            assert row.flags == sorted(lot_flags[key_of(row)] | own)
    assert len(raised) >= 5


def test_dimension_takes_the_latest_known_values(build, admitted):
    latest = defaultdict(dict)
    for lot in sorted(admitted, key=lambda x: (x.snapshot_created_at, x.snapshot_id, x.investment_id)):
        known = {c: lot[c] for c in ("isin_code", "indexer", "purchase_date", "fund_cnpj", "ticker") if lot[c] is not None}
        latest[lot.product_family, lot.holding_key] |= known
    families = {"indexer": ("bank", "credit", "treasure"), "purchase_date": ("bank", "credit", "treasure"), "fund_cnpj": ("funds",), "ticker": ("variable",)}
    dim = build.dim_holding.collect()
    assert {(r.product_family, r.holding_key) for r in dim} == latest.keys() and len(dim) == len(latest)
    for row in dim:
        known = latest[row.product_family, row.holding_key]
        assert row.isin_code == known.get("isin_code")
        for column, own in families.items():
            assert row[column] == (known.get(column) if row.product_family.startswith(own) else None)


def test_reports_show_the_latest_sync_of_each_account(build):
    fct, dim, movements = build.fct_holdings, build.dim_holding, build.fct_movements
    holdings, names = fct.collect(), {(r.product_family, r.holding_key): r.holding_name for r in dim.collect()}
    newest = {}
    for row in holdings:
        series = key_of(row, SERIES[:2])
        newest[series] = max(newest.get(series, (row.snapshot_created_at, row.snapshot_id)), (row.snapshot_created_at, row.snapshot_id))
    current = {key_of(r, SERIES): r for r in holdings if newest[key_of(r, SERIES[:2])] == (r.snapshot_created_at, r.snapshot_id)}

    report = M.wealth_holdings(fct, dim).collect()
    assert sorted(map(str, (key_of(r, SERIES) for r in report))) == sorted(map(str, current))
    assert all(r.holding_name == names[r.product_family, r.holding_key] for r in report)
    amounts = [current[key_of(r, SERIES)].gross_amount for r in report]
    known = [a for a in amounts if a is not None]
    assert known == sorted(known, reverse=True) and amounts[len(known) :] == [None] * (len(amounts) - len(known))

    shown = M.wealth_movements(movements, fct, dim).collect()
    expected = [r.transaction_id for r in movements.collect() if key_of(r, SERIES) in current]
    assert sorted(r.transaction_id for r in shown) == sorted(expected) and len(shown) > 10
    dated = [(r.transaction_date, r.transaction_id) for r in shown if r.transaction_date]
    assert dated == sorted(dated) and all(r.transaction_date is None for r in shown[len(dated) :])
