"""Builds conversations from messages that quote each other, and removes the quotes.

Quote marks at the head of a line give its level. What a message quotes at one level is
a passage; normalised and hashed, it is joined to the messages of the same mailbox that
wrote it. The latest earlier one is the parent, since people answer what was said last.
A message that quotes only a part, or several messages, goes by single lines: the message
that most of them come from is the parent. If no first-level passage is known, as when
the direct parent is missing or wrote nothing, the next level that is decides. Parent
links are then followed in doubling steps to the root, which names the conversation and
counts the depth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdwise.sources.workspace import run_dir

_MARKS = r"^(?:[ \t]*>)+"


def quote_level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), "[^>]", ""))


def normalised(line: Column) -> Column:
    """The line without quote marks, case and spacing; empty if nothing is left."""
    return F.lower(F.trim(F.regexp_replace(F.regexp_replace(line, _MARKS, ""), r"\s+", " ")))


def without_quotes(text: Column) -> Column:
    return F.trim(F.array_join(F.filter(F.split(text, "\n"), lambda line: quote_level(line) == 0), "\n"))


def passages(messages: DataFrame) -> DataFrame:
    """Each non-empty line of a message, and all lines of one quote level together (``whole``), as hashes.

    Returns ``message_id``, ``sent``, ``level``, ``whole`` and ``passage``, which covers the mailbox.
    """
    names = ["mailbox", "message_id", "sent"]
    lines = messages.select(*names, F.posexplode(F.split("text", "\n")).alias("at", "line"))
    lines = lines.select(*names, "at", quote_level(F.col("line")).alias("level"), normalised(F.col("line")).alias("line")).filter("line != ''")
    text = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "line"))), lambda item: item["line"]), "\n")
    texts = lines.groupBy(*names, "level").agg(text.alias("line"))
    both = lines.drop("at").withColumn("whole", F.lit(False)).unionByName(texts.withColumn("whole", F.lit(True)))
    return both.select("message_id", "sent", "level", "whole", F.xxhash64("mailbox", "whole", "line").alias("passage"))


def latest_origins(found: DataFrame) -> DataFrame:
    """Quoted passages with ``origin``, the latest earlier message that wrote the passage itself.

    Rows are sorted by passage and time over ranges of equal size, so a passage that very
    many messages share spans several tasks. What one range leaves to the next is a row
    for each passage that crosses a boundary.
    """
    spark, location = found.sparkSession, run_dir(found.sparkSession, "passages")
    own = (F.col("level") == 0).alias("own")
    found.withColumn("own", own).repartitionByRange("passage", "sent").withColumn("part", F.spark_partition_id()).write.parquet(location)
    rows = spark.read.parquet(location)
    message = F.when(F.col("own"), F.struct("sent", "message_id"))
    until = Window.partitionBy("part", "passage").orderBy("sent", "own").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    near = rows.withColumn("near", F.last(message, ignorenulls=True).over(until)).filter("NOT own")

    edges = rows.groupBy("part").agg(F.array(F.min("passage"), F.max("passage")).alias("edge")).select(F.explode("edge").alias("passage"))
    crossing = rows.join(edges.distinct(), "passage", "left_semi").groupBy("passage", "part").agg(F.max(message).alias("last"))
    before = Window.partitionBy("passage").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    left = crossing.withColumn("far", F.last("last", ignorenulls=True).over(before)).select("passage", "part", "far")
    origin = F.coalesce("near", "far").alias("origin")
    return near.join(left, ["passage", "part"], "left").select("message_id", "sent", "level", "whole", origin).filter("origin IS NOT NULL")


def parent_links(messages: DataFrame) -> DataFrame:
    """``message_id`` and ``parent_id`` of each message that quotes an earlier one of its mailbox, at any level."""
    quoted = latest_origins(passages(messages)).filter(F.col("origin.sent") < F.col("sent"))
    votes = quoted.groupBy("message_id", "level", "origin").agg(F.max("whole").alias("whole"), F.count("*").alias("n"))
    best = F.max(F.struct(-F.col("level"), "whole", "n", "origin.sent", "origin.message_id")).alias("best")
    return votes.groupBy("message_id").agg(best).select("message_id", F.col("best.message_id").alias("parent_id"))


def reply_roots(links: DataFrame) -> DataFrame:
    """``message_id``, the ``root`` of its chain of parents, and ``depth``, the links between them.

    Each round doubles the distance covered and is written to the shared folder.
    Parents are always older, so there are no cycles.
    """
    spark, root, number = links.sparkSession, run_dir(links.sparkSession, "replies"), 0
    reach = links.select("message_id", F.col("parent_id").alias("root"), F.lit(1).cast("long").alias("depth"))
    while True:
        location = f"{root}/{number}"
        reach.write.parquet(location)
        reach, number = spark.read.parquet(location), number + 1
        onward = reach.select(F.col("message_id").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"))
        joined = reach.join(onward, "root", "left")
        if joined.filter("next IS NOT NULL").isEmpty():
            return reach
        reach = joined.select("message_id", F.coalesce("next", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"))


def quoted_conversations(messages: DataFrame) -> DataFrame:
    """One row per message: its conversation, parent, depth, role and text without quotes.

    ``messages`` has ``mailbox``, ``message_id``, ``sent`` (any order), ``role`` and ``text``.
    Within a conversation, (``depth``, ``sent``) is the order of replies. A message that
    quotes nothing known starts its own conversation; so does one with a null or empty
    text. Of rows that repeat a ``message_id`` the least one counts; rows without one are left
    out, as nothing could refer to them. Other columns are ignored.
    """
    row = F.min(F.struct("mailbox", "sent", "role", F.coalesce("text", F.lit("")).alias("text"))).alias("row")
    single = messages.filter("message_id IS NOT NULL").groupBy("message_id").agg(row).select("message_id", "row.*")
    location = run_dir(messages.sparkSession, "parents")
    parent_links(single).write.parquet(location)
    links = messages.sparkSession.read.parquet(location)
    placed = single.join(links, "message_id", "left").join(reply_roots(links), "message_id", "left")
    return placed.select(
        F.coalesce("root", "message_id").alias("conversation_id"),
        "message_id",
        "parent_id",
        F.coalesce("depth", F.lit(0)).alias("depth"),
        "sent",
        "role",
        without_quotes(F.col("text")).alias("text"),
    )
