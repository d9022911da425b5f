"""Sinks: raw loads, clustered compaction, customer exports and erasure rewrites."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.functions.columns import ascii_lower, trim_ws
from holdwise.operators.incremental import upsert
from holdwise.sources import feeds
from holdwise.sources.lookups import bounded_broadcast
from holdwise.sources.workspace import new_version_dir, publish, write_version

RAW_SCHEMA = "holdwise_raw"
TARGET_FILE_BYTES = 128 * 1024 * 1024


def load_raw(spark: SparkSession, base_dir: str, table: str = "raw_positions", schema: str = RAW_SCHEMA) -> DataFrame:
    """Load a landed feed into ``schema.table`` under its declared all-string schema, replacing any earlier load.

    Nothing is inferred, trimmed, parsed or dropped; loading twice gives the
    same table. Returns the table as read back.
    """
    df = feeds.read_table(spark, base_dir, table)
    return publish(df, f"{schema}.{table}", comment=f"landed {table}, declared string schema")


def input_bytes(df: DataFrame) -> int:
    """Total size of the files a DataFrame scans, from the Hadoop file system."""
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for f in df.inputFiles():
        path = jvm.org.apache.hadoop.fs.Path(f)
        total += path.getFileSystem(conf).getFileStatus(path).getLen()
    return total


CLUSTER_KEYS = ("party_id", "snapshot_created_at", "snapshot_id")


def files_for(df: DataFrame, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """How many files of about ``target_bytes`` hold what ``df`` scans."""
    return max(1, math.ceil(input_bytes(df) / target_bytes))


def write_clustered(df: DataFrame, location: str, by=CLUSTER_KEYS, n_files: int = 1) -> str:
    """Range-partition on ``by`` (NULLs last) into ``n_files`` files, each sorted, so min/max statistics skip files.

    Ranges come from sampling the keys, so a customer with a third of all
    rows spans several files instead of one.
    """
    order = [F.col(c).asc_nulls_last() for c in by]
    clustered = df.repartitionByRange(n_files, *order).sortWithinPartitions(*order)
    return write_version(clustered, location)


def compact(df: DataFrame, table: str, target_bytes: int = TARGET_FILE_BYTES, by=CLUSTER_KEYS) -> DataFrame:
    """Rewrite ``df`` into files of about ``target_bytes`` ordered by ``by``, then swap ``table`` to them.

    The file count is the scanned Parquet size over the target; the new
    files go to a new folder and the table switches only when they are
    complete. Rows are unchanged.
    """
    spark = df.sparkSession
    location = new_version_dir(spark, table.replace(".", "/"))
    write_clustered(df, location, by, files_for(df, target_bytes))
    schema, _, _ = table.rpartition(".")
    if schema:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{location}'")
    return spark.table(table)


def normalize_party(c) -> F.Column:
    """Party ids compared after trimming white space and lower-casing ASCII letters."""
    return ascii_lower(trim_ws(c))


def erased_parties(requests: DataFrame) -> DataFrame:
    """Normalized ids of customers with an erase request (each once)."""
    return (
        requests.where(ascii_lower(trim_ws("request_kind")) == "erase")
        .select(normalize_party("party_id").alias("_party_key"))
        .distinct()
    )


def without_parties(df: DataFrame, erased: DataFrame) -> DataFrame:
    """Rows of ``df`` whose customer is not erased; all other rows unchanged, repeats kept.

    The erase list is broadcast when its size check passes, otherwise the
    anti join shuffles.
    """
    keyed = df.withColumn("_party_key", normalize_party("party_id"))
    return keyed.join(bounded_broadcast(erased), "_party_key", "left_anti").drop("_party_key")


def erase_everywhere(tables: dict[str, DataFrame], erased: DataFrame, schema: str) -> dict[str, DataFrame]:
    """Rewrite every table without the erased customers and swap each to its new version."""
    return {name: publish(without_parties(df, erased), f"{schema}.{name}") for name, df in tables.items()}


def _csv_ready(df: DataFrame) -> DataFrame:
    """Arrays rendered as '[a, b]' text, since CSV has no array type."""
    cols = []
    for f in df.schema.fields:
        if f.dataType.typeName() == "array":
            cols.append(F.concat(F.lit("["), F.array_join(F.col(f.name), ", "), F.lit("]")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def export_parties(report: DataFrame, parties: DataFrame, location: str, order: list) -> DataFrame:
    """Write one ordered CSV per requested customer (header, NULL as text) under ``location/party_id=<id>``.

    Returns one row per requested party with its row count, read from the files,
    and status: 'written', or 'failed' when the customer has no rows.
    """
    wanted = parties.select("party_id").distinct()
    rows = report.join(bounded_broadcast(wanted), "party_id", "left_semi")
    out = _csv_ready(rows).repartition("party_id").sortWithinPartitions("party_id", *order)
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("nullValue", "NULL")
        .partitionBy("party_id")
        .csv(location)
    )
    written = feeds.strings([f.name for f in out.schema if f.name != "party_id"] + ["party_id"])
    files = out.sparkSession.read.schema(written).option("header", True).option("multiLine", True).csv(location)
    counts = files.groupBy("party_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return wanted.join(counts, "party_id", "left").select(
        "party_id",
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.when(F.col("n_rows") > 0, "written").otherwise("failed").alias("status"),
    )


def record_exports(exports: DataFrame, table: str = "holdwise_export.current_files") -> DataFrame:
    """Note in ``table`` where each customer's newest file of each report lies.

    ``exports`` is what ``export_parties`` returned, with ``report`` and ``location``.
    Failed exports leave the table's earlier entry as it is. Returns ``exports``
    with the current location, NULL for customers who never had a file.
    """
    spark, keys = exports.sparkSession, ["report", "party_id"]
    current = spark.table(table) if spark.catalog.tableExists(table) else None
    new = exports.where(F.col("status") == "written").select(*keys, "n_rows", "location")
    current = publish(upsert(current, new, keys), table)
    return exports.drop("location").join(current.select(*keys, "location"), keys, "left")
