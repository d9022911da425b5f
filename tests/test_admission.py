"""Every lot of a messy feed gets exactly one verdict."""

from pyspark.sql import functions as F

from holdwise.plans.build import Build


def test_every_lot_gets_one_verdict(spark, data_root):
    from holdwise.sources.feeds import raw_positions, raw_transactions

    d = f"{data_root}/odd"
    b = Build(raw_positions(spark, d), raw_transactions(spark, d))
    lots = b.lots
    n_lots = lots.count()
    assert lots.select("snapshot_id", "investment_id").distinct().count() == n_lots
    assert lots.where(F.col("admission").isNull()).count() == 0
    raw_keys = (
        raw_positions(spark, d).select("snapshot_id", "investment_id").distinct().count()
    )
    assert n_lots == raw_keys
