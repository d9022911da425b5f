"""Releases: sets of published tables that go live together.

Every release keeps its tables in folders of its own. ``<schema>_releases`` holds one
table per published table, partitioned by release, and ``live``, which names the release
being served. The tables that consumers read are views in ``<schema>`` that look the live
release up, so one write of ``live`` switches all of them. A stop at any point leaves one
whole release in service, and Spark reads only that release's files.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from holdwise.sources.workspace import publish, read_version

LIVE = "release string, table_name string, location string, n_rows bigint"


def _live(schema: str) -> str:
    return f"{schema}_releases.live"


def serving(spark: SparkSession, schema: str) -> DataFrame:
    """What the published tables serve now: the release, each table's folder and its number of rows."""
    if spark.catalog.tableExists(_live(schema)):
        return spark.table(_live(schema))
    return spark.createDataFrame([], LIVE)


def _view_columns(df: DataFrame, comments: Mapping[str, str]) -> str:
    text = lambda c: comments[c].replace("'", "")
    return ", ".join(f"`{c}` COMMENT '{text(c)}'" if c in comments else f"`{c}`" for c in df.columns)


def go_live(
    spark: SparkSession,
    schema: str,
    release: str,
    locations: Mapping[str, str],
    comments: Mapping[str, Mapping[str, str]] | None = None,
) -> None:
    """Serve the written tables in ``locations`` as ``release``; tables not named stay as the live release has them."""
    for name in (schema, f"{schema}_releases"):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name}")
    before = {r.table_name: (r.location, r.n_rows) for r in serving(spark, schema).collect()}
    if not before:
        publish(spark.createDataFrame([], LIVE), _live(schema))
    rows = []
    for name in sorted(before.keys() | locations.keys()):
        location, n_rows = before.get(name, (None, None))
        if name in locations:
            location = locations[name]
            n_rows = read_version(spark, location).count()
        rows.append((release, name, location, n_rows))
        table, df = f"{schema}_releases.{name}", read_version(spark, location)
        if not spark.catalog.tableExists(table):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
            root = location.rpartition("/")[0]
            spark.sql(f"CREATE TABLE {table} ({columns}, _release string) USING parquet PARTITIONED BY (_release) LOCATION '{root}/releases'")
        spark.sql(f"ALTER TABLE {table} ADD PARTITION (_release = '{release}') LOCATION '{location}'")
        if not spark.catalog.tableExists(f"{schema}.{name}"):
            spark.sql(
                f"CREATE VIEW {schema}.{name} ({_view_columns(df, (comments or {}).get(name, {}))}) AS "
                f"SELECT {', '.join(f'`{c}`' for c in df.columns)} FROM {table} "
                f"WHERE _release = (SELECT max(release) FROM {_live(schema)})"
            )
    publish(spark.createDataFrame(rows, LIVE).coalesce(1), _live(schema))  # the switch


def withdraw_earlier(spark: SparkSession, schema: str) -> None:
    """Forget all releases but the live one; their folders stay until they are removed."""
    for release, name in {(r.release, r.table_name) for r in serving(spark, schema).collect()}:
        table = f"{schema}_releases.{name}"
        for (partition,) in spark.sql(f"SHOW PARTITIONS {table}").collect():
            old = partition.partition("=")[2]
            if old != release:
                spark.sql(f"ALTER TABLE {table} DROP PARTITION (_release = '{old}')")
