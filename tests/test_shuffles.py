"""Jobs over raw deliveries sort after the shuffle, or not at all."""

import time

from holdwise.operators import gates, retention
from holdwise.operators.movements import co_admitted_pairs
from holdwise.plans import jobs
from holdwise.sources.workspace import stored
from tests.feedrows import fund_detail, positions_df, transactions_df


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_newest_deliveries_are_sorted_after_the_shuffle(spark, scratch_dir):
    positions_df(spark, [fund_detail("s", "a", "12345678000195")]).write.parquet(f"{scratch_dir}/raw_positions.parquet")
    above, *rest = plan_of(jobs.latest_delivery(spark, scratch_dir)).split("Exchange")
    assert "Sort" in above and len(rest) == 1 and "Sort" not in rest[0]


def test_deliveries_of_a_grain_are_compared_without_sorting(spark):
    grains = gates.position_grains(positions_df(spark, []))
    plan = plan_of(grains.groupBy("kind", "snapshot_id", "investment_id").count())
    assert "Sort" not in plan and plan.count("Exchange") == 1


def test_a_write_leaves_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        files = disk.getAllFiles()
        return {name for name in (files.apply(k).getName() for k in range(files.size())) if name.startswith("shuffle_")}

    before, deadline = shuffled(), time.monotonic() + 20
    stored(spark.range(1000).repartition(3, "id"), "shuffled_once")
    while (left := shuffled() - before) and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not [name for name in left if name.endswith(".data")]


def test_pruning_moves_payloads_once(spark):
    positions, transactions = positions_df(spark, []), transactions_df(spark, [])
    for kept in (retention.needed_positions(positions), retention.needed_transactions(transactions)):
        assert plan_of(kept).count("Exchange") == 1
