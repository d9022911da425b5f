"""Which raw deliveries reprocessing still needs, so that superseded copies can be purged.

A build reads only the newest delivery of each lot payload and of each movement. Older
ones are personal data without a use. What cannot be read yet is kept, since a later
repair may need it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdwise.functions.columns import json_object, lower_family, parse_json, required_wall_clock
from holdwise.operators.gates import content_digest

PAYLOAD_KEY = ["snapshot_id", "investment_id", "payload_kind"]


def _digest(rows: DataFrame) -> Column:
    """128 bits that stand for a whole row, so payloads are neither compared nor moved to find repeats."""
    return F.substring(F.unhex(content_digest(rows)), 1, 16)


def _kept(rows: DataFrame, keys: list[str], newest: dict[str, Column], needed: Column) -> DataFrame:
    """The ``needed`` rows, exact repeats once; ``newest`` are maxima over all rows that share ``keys``.

    Rows must have been dealt out by the keys or some of them: one sort then serves both, and payloads move once.
    """
    repeats = Window.partitionBy(*keys).orderBy("_digest")
    group = repeats.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first = ~F.lag("_digest").over(repeats).eqNullSafe(F.col("_digest"))
    marked = rows.withColumns({name: F.max(c).over(group) for name, c in newest.items()} | {"_first": first})
    return marked.where(F.col("_first") & needed)


def needed_positions(raw_positions: DataFrame) -> DataFrame:
    """The newest deliveries of each lot payload and, if none of them can be read, the newest that can.

    Deliveries that tie are all kept, exact repeats once.
    """
    rows = raw_positions.repartition("snapshot_id").withColumns(
        {
            "_digest": _digest(raw_positions),
            "_at": required_wall_clock("ingested_at", "ingested_at"),
            "_valid": parse_json("payload_json").isNotNull(),
        }
    )
    newest = {"_newest": F.col("_at"), "_readable": F.when(F.col("_valid"), F.col("_at"))}
    needed = F.col("_at").eqNullSafe(F.col("_newest")) | (F.col("_valid") & (F.col("_at") == F.col("_readable")))
    return _kept(rows, PAYLOAD_KEY, newest, needed).select(*raw_positions.columns)


def needed_transactions(raw_transactions: DataFrame) -> DataFrame:
    """The newest delivery of each movement, and every row whose payload names none.

    Newest is by arrival, sync and endpoint. Deliveries that tie are all kept, exact repeats once.
    """
    transaction_id = json_object(parse_json("transaction_json"), "$", "transactionId:string")["transactionId"]
    named, order = F.col("_id").isNotNull(), F.struct(required_wall_clock("ingested_at", "ingested_at").alias("at"), "snapshot_id", "payload_source")
    rows = raw_transactions.withColumns({"_id": transaction_id, "_digest": _digest(raw_transactions)})
    rows = rows.withColumn("_nameless", F.when(~named, F.col("_digest"))).repartition("_id", "_nameless")
    rows = rows.withColumns({"_family": F.when(named, lower_family("investment_type")), "_order": F.when(named, order)})
    needed = ~named | (F.col("_order") == F.col("_newest"))
    return _kept(rows, ["_id", "_nameless", "_family"], {"_newest": F.col("_order")}, needed).select(*raw_transactions.columns)


NEEDED = {"raw_positions": needed_positions, "raw_transactions": needed_transactions}


def pruning_report(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]) -> DataFrame:
    """Rows of each feed and family before and after a purge: repeats, superseded and kept ones."""
    family = lower_family("investment_type").alias("product_family")
    parts = []
    for name, stored in before.items():
        feed = F.lit(name.removeprefix("raw_")).alias("feed")
        there = stored.select(feed, family, _digest(stored).alias("_digest"), F.lit(0).alias("_kept"))
        left = after[name].select(feed, family, F.lit(None).cast("binary").alias("_digest"), F.lit(1).alias("_kept"))
        parts.append(there.unionByName(left))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    n_kept = F.sum("_kept")
    return rows.groupBy("feed", "product_family").agg(
        F.count("_digest").alias("n_rows"),
        (F.count("_digest") - F.count_distinct("_digest")).alias("n_repeats"),
        (F.count_distinct("_digest") - n_kept).alias("n_superseded"),
        n_kept.alias("n_kept"),
    )
