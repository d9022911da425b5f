"""What differs between two releases of the published tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLE_KEYS = {
    "fct_holdings": ["product_family", "holding_key", "snapshot_id", "account_id"],
    "dim_holding": ["product_family", "holding_key"],
    "fct_movements": ["product_family", "transaction_id"],
}
# Arrival time and labels of the envelope change with every delivery; they say nothing about the record.
NOT_COMPARED = {"ingested_at", "institution_id", "institution_name", "currency"}
TOLERANCE = 1e-9


def _differs(field: T.StructField) -> Column:
    """Whether a column differs between ``_old`` and ``_new``; numbers may be off by a relative ``TOLERANCE``."""
    old, new = F.col(f"_old.{field.name}"), F.col(f"_new.{field.name}")
    same = old.eqNullSafe(new)
    if isinstance(field.dataType, T.NumericType):
        a, b = old.cast("double"), new.cast("double")
        same |= F.coalesce(F.abs(a - b) <= TOLERANCE * F.greatest(F.abs(a), F.abs(b)), F.lit(False))
    return ~same


def table_changes(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Added, removed and changed rows of one published table, matched by its key."""
    keys = TABLE_KEYS[name]
    compared = sorted((f for f in after.schema if f.name not in NOT_COMPARED | set(keys)), key=lambda f: f.name)
    side = lambda df, alias: df.select(*keys, F.struct(*[f.name for f in compared]).alias(alias))
    both = side(before, "_old").join(side(after, "_new"), keys, "full_outer")
    changed = F.array_compact(F.array(*[F.when(_differs(f), F.lit(f.name)) for f in compared]))
    matched = F.col("_old").isNotNull() & F.col("_new").isNotNull()
    known = lambda c: (F.col(c) if c in keys else F.lit(None).cast("string")).alias(c)
    party = F.coalesce("_new.party_id", "_old.party_id") if "party_id" in after.columns else F.lit(None).cast("string")
    return (
        both.withColumn("changed_columns", F.when(matched, changed).otherwise(F.array().cast("array<string>")))
        .where(~matched | (F.size("changed_columns") > 0))
        .select(
            F.lit(name).alias("table_name"),
            "product_family",
            F.col(keys[1]).alias("record_id"),
            known("snapshot_id"),
            known("account_id"),
            party.alias("party_id"),
            F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed").alias("change"),
            "changed_columns",
        )
    )


def published_changes(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]) -> DataFrame:
    """What a new release changes in the published tables; unchanged rows don't appear."""
    return reduce(DataFrame.unionByName, [table_changes(name, before[name], after[name]) for name in TABLE_KEYS])
