"""The build: raw feeds to canonical lots and movements, holdings and the published tables.

``Build`` wires the operators together. Each property is a DataFrame defined
once, so every consumer of, say, the de-duplicated movements shares one
definition. The three stages that many others read (canonical lots, canonical
transactions and de-duplicated movements) are written once to a fresh folder
under the session's shared folder and read back: the JSON parsing and the
admission windows then run once per build instead of once per consumer, and a
lost executor recomputes from those files rather than from the raw feeds.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame

from holdwise.operators import gates
from holdwise.operators import holdings as H
from holdwise.operators import lots as L
from holdwise.operators import marts as M
from holdwise.operators import movements as MV
from holdwise.operators import staging as S
from holdwise.sources.workspace import run_dir, write_version


class Build:
    """Lazy DataFrames of every build stage over one pair of raw feeds."""

    def __init__(
        self,
        raw_positions: DataFrame,
        raw_transactions: DataFrame,
        materialize: bool = True,
        materialize_staging: bool = False,
    ):
        """``materialize_staging`` also writes the three staged tables, for runs that read them more than once.

        How often their rows break the staging rules is then counted as they are
        written, and kept in ``staging_failures`` by table and rule.
        """
        self.raw_positions = raw_positions
        self.raw_transactions = raw_transactions
        self.materialize = materialize
        self.materialize_staging = materialize and materialize_staging
        self._root: str | None = None
        self.stage_locations: dict[str, str] = {}
        self.staging_failures: dict[str, dict[str, int]] = {}

    def _stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write a shared stage once and read it back (cutting its lineage), when materializing."""
        if not self.materialize:
            return df
        spark = df.sparkSession
        if self._root is None:
            self._root = run_dir(spark, "build-stages")
        location = f"{self._root}/{name}"
        write_version(df, location)
        self.stage_locations[name] = location
        return spark.read.parquet(location)

    def _staging(self, name: str, df: DataFrame, failures: Mapping[str, Column]) -> DataFrame:
        if not self.materialize_staging:
            return df
        counted, totals = gates.observed(df, failures)
        staged = self._stage(name, counted)
        self.staging_failures[name] = totals.get
        return staged

    # staging
    @cached_property
    def staged_detail(self) -> DataFrame:
        return self._staging("staged_detail", S.stage_detail(self.raw_positions), gates.detail_failures())

    @cached_property
    def staged_balances(self) -> DataFrame:
        return self._staging("staged_balances", S.stage_balances(self.raw_positions), gates.balances_failures())

    @cached_property
    def staged_transactions(self) -> DataFrame:
        return self._staging("staged_transactions", S.stage_transactions(self.raw_transactions), gates.transaction_failures())

    # lots
    @cached_property
    def paired(self) -> DataFrame:
        return L.pair_payloads(self.staged_detail, self.staged_balances)

    @cached_property
    def lots(self) -> DataFrame:
        return self._stage("canonical_lots", L.judge_lots(self.paired))

    @cached_property
    def duplicate_groups(self) -> DataFrame:
        return L.duplicate_groups(self.lots)

    # movements
    @cached_property
    def canonical_transactions(self) -> DataFrame:
        return self._stage("canonical_transactions", MV.canonical_transactions(self.staged_transactions))

    @cached_property
    def keyed_transactions(self) -> DataFrame:
        return MV.attach_holding_key(self.canonical_transactions, self.lots)

    @cached_property
    def co_admitted_pairs(self) -> DataFrame:
        return MV.co_admitted_pairs(self.lots)

    @cached_property
    def movements(self) -> DataFrame:
        """De-duplicated movements with their canonical fields and the ``reissued`` flag."""
        return self._stage("movements", MV.dedup_reissued(self.keyed_transactions, self.lots))

    # holdings
    @cached_property
    def holding_rows(self) -> DataFrame:
        return H.build_holdings(self.lots, self.movements)

    # published
    @cached_property
    def fct_holdings(self) -> DataFrame:
        return M.fct_holdings(self.holding_rows)

    @cached_property
    def stored_holdings(self) -> DataFrame:
        """The holdings fact, written once for reports that read it several times."""
        return self._stage("fct_holdings", self.fct_holdings)

    @cached_property
    def dim_holding(self) -> DataFrame:
        return M.dim_holding(self.lots)

    @cached_property
    def fct_movements(self) -> DataFrame:
        return M.fct_movements(self.movements)

    def published(self) -> dict[str, DataFrame]:
        return {
            "fct_holdings": self.fct_holdings,
            "dim_holding": self.dim_holding,
            "fct_movements": self.fct_movements,
        }
