"""Reading the landed feeds under declared schemas.

Both feeds are schema-on-read: every column is text and payloads are verbatim
JSON. The schemas are declared, never inferred, so a drifting file cannot
silently change a type.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ENVELOPE_COLUMNS = (
    "institution_id",
    "institution_name",
    "party_id",
    "account_id",
    "connection_id",
    "snapshot_id",
    "snapshot_created_at",
    "investment_id",
    "investment_type",
    "s3_uri",
    "ingested_at",
)

POSITION_COLUMNS = ENVELOPE_COLUMNS + ("payload_kind", "payload_json")
TRANSACTION_COLUMNS = ENVELOPE_COLUMNS + ("payload_source", "page", "query_window", "transaction_json")


def strings(names) -> T.StructType:
    """A schema of nullable text columns."""
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


POSITIONS_SCHEMA = strings(POSITION_COLUMNS)
TRANSACTIONS_SCHEMA = strings(TRANSACTION_COLUMNS)

PARTY_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("party_id", T.StringType(), True),
        T.StructField("request_kind", T.StringType(), True),
        T.StructField("requested_at", T.TimestampNTZType(), True),
        T.StructField("note", T.StringType(), True),
    ]
)

MOVEMENT_CATEGORIES_SCHEMA = strings(("product_family", "transaction_type", "category"))

FEEDS = {
    "positions": ("raw_positions", POSITIONS_SCHEMA),
    "transactions": ("raw_transactions", TRANSACTIONS_SCHEMA),
}

TABLE_SCHEMAS = {
    "raw_positions": POSITIONS_SCHEMA,
    "raw_transactions": TRANSACTIONS_SCHEMA,
    "party_requests": PARTY_REQUESTS_SCHEMA,
    "movement_categories": MOVEMENT_CATEGORIES_SCHEMA,
}


def table_path(base_dir: str, table: str) -> str:
    """Location of one landed table under a directory of Parquet tables."""
    return os.path.join(base_dir, f"{table}.parquet")


def read_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read one landed table with its declared schema (no inference)."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(base_dir, table))


def read_feed(spark: SparkSession, base_dir: str, feed: str) -> DataFrame:
    """Scan the positions or transactions feed as strings."""
    table, _ = FEEDS[feed]
    return read_table(spark, base_dir, table)


def raw_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "raw_positions")


def raw_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "raw_transactions")



def party_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "party_requests")


def movement_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "movement_categories")
