"""Changes between two releases of the published tables, on made-up rows."""

from datetime import datetime

from holdwise.operators import marts as M
from holdwise.operators.changes import table_changes


def movements(spark, *rows):
    """Movement rows given as dicts; columns that are left out are NULL."""
    base = {"party_id": "p", "account_id": "a", "product_family": "funds", "data_quality_flags": []}
    schema = "party_id string, account_id string, product_family string, transaction_id string, quantity double, gross_amount double, currency string, ingested_at timestamp_ntz, data_quality_flags array<string>"
    names = [part.split()[0] for part in schema.split(", ")]
    df = spark.createDataFrame([tuple((base | r).get(n) for n in names) for r in rows], schema)
    absent = {f.name: f.dataType for f in M.FCT_MOVEMENTS if f.name not in names}
    return M.conform(df.selectExpr("*", *[f"CAST(NULL AS {t.simpleString()}) AS {n}" for n, t in absent.items()]), M.FCT_MOVEMENTS)


def test_changes_of_movements(spark):
    before = movements(
        spark,
        {"transaction_id": "same", "quantity": 3.0, "currency": "BRL"},
        {"transaction_id": "close", "gross_amount": 1e9},
        {"transaction_id": "moved", "quantity": 1.0, "gross_amount": 10.0},
        {"transaction_id": "flagged"},
        {"transaction_id": "gone", "party_id": "q"},
    )
    after = movements(
        spark,
        {"transaction_id": "same", "quantity": 3.0, "currency": "USD", "ingested_at": datetime(2026, 1, 1)},
        {"transaction_id": "close", "gross_amount": 1e9 + 0.5},
        {"transaction_id": "moved", "quantity": None, "gross_amount": 10.1, "party_id": "r"},
        {"transaction_id": "flagged", "data_quality_flags": ["transaction_date:missing"]},
        {"transaction_id": "new"},
    )
    found = {r.record_id: (r.party_id, r.change, r.changed_columns) for r in table_changes("fct_movements", before, after).collect()}
    assert found == {
        "moved": ("r", "changed", ["gross_amount", "party_id", "quantity"]),
        "flagged": ("p", "changed", ["data_quality_flags"]),
        "gone": ("q", "removed", []),
        "new": ("p", "added", []),
    }
    assert table_changes("fct_movements", after, after).count() == 0


def test_the_dimension_has_no_customer(spark):
    schema = M.DIM_HOLDING
    row = lambda name: ("funds", "k", name, *[None] * (len(schema) - 3))
    old, new = (spark.createDataFrame([row(name)], schema) for name in ("A", "B"))
    assert [tuple(r) for r in table_changes("dim_holding", old, new).collect()] == [("dim_holding", "funds", "k", None, None, None, "changed", ["holding_name"])]
