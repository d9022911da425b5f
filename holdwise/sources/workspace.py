"""Where written tables live: versioned folders under the cluster's shared folder.

Every written table gets a fresh folder per run (``<root>/<table>/v-<id>``),
and a catalog table is pointed at it only once the write has completed. A
reader therefore always sees a whole version, a failed or lost job leaves the
live version untouched, and nothing is ever overwritten in place. Old versions
are left for readers still holding them.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
#: of stored tables; payloads and ids take about half the room that they do by default
CODEC = "zstd"
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_recorders: list[list[str]] = []


@contextmanager
def recorded_folders() -> Iterator[list[str]]:
    """Lists every folder that this process makes while the context is open.

    What a run may remove afterwards is what it has listed itself.
    """
    made: list[str] = []
    _recorders.append(made)
    try:
        yield made
    finally:
        _recorders.remove(made)


def _record(location: str) -> str:
    for made in _recorders:
        made.append(location)
    return location


def remove_folders(spark: SparkSession, made: list[str]) -> list[str]:
    """Removes folders that this run has recorded; returns those that could not be removed."""
    conf, left = spark.sparkContext._jsc.hadoopConfiguration(), []
    for location in made:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
        files = path.getFileSystem(conf)
        if files.exists(path) and not files.delete(path, True):
            left.append(location)
    return left


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a single-machine session with no setting, a fresh local folder is
    created and registered; a cluster session without the setting is refused,
    since a machine-local folder is not visible to every executor.
    """
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if not root:
        opt = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = opt.get() if opt.isDefined() else None
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="holdwise-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_version_dir(spark: SparkSession, table: str) -> str:
    """A fresh folder for one written version of ``table``."""
    return _record(f"{work_root(spark)}/{table}/v-{uuid.uuid4().hex}")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job (its private tables and stream checkpoints)."""
    return _record(f"{work_root(spark)}/{name}-{uuid.uuid4().hex}")


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries that run meanwhile remove their shuffle files when they end.

    By default the files stay until the driver collects garbage, so a run of many writes would keep those of all of them.
    """
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)


def write_version(df: DataFrame, location: str, partition_by: tuple[str, ...] = ()) -> str:
    writer = df.write.mode("errorifexists").format("parquet").option("compression", CODEC)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with shuffles_freed(df.sparkSession):
        writer.save(location)
    return location


def publish(df: DataFrame, table: str, location: str | None = None, comment: str | None = None) -> DataFrame:
    """Write ``df`` as a new version and point the catalog table ``table`` (``schema.name``) at it.

    The schema is created if absent. The table switches to the new folder
    only after the write completed, so readers never see a partial table.
    """
    spark = df.sparkSession
    schema, _, name = table.rpartition(".")
    if schema:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    location = location or new_version_dir(spark, table.replace(".", "/"))
    write_version(df, location)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{location}'")
    if comment:
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('comment' = '{comment.replace(chr(39), '')}')")
    return spark.table(table)


def read_version(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(location)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder and read back, for results that are read several times."""
    return read_version(df.sparkSession, write_version(df, new_version_dir(df.sparkSession, name)))
