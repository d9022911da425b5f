"""Audits compared with independently written DuckDB SQL over the sf0.01 tables."""

import datetime as dt
import decimal
import math

import duckdb
import pytest

from holdwise.operators import audits_sql as SQL
from holdwise.sources import sinks_sql
from holdwise.plans import audit_jobs, load_jobs, quality_jobs

CASES = {
    "accounts_per_party_histogram": (SQL.ACCOUNTS_PER_PARTY_HISTOGRAM_SQL, audit_jobs.accounts_per_party_histogram),
    "institution_profile": (SQL.INSTITUTION_PROFILE_SQL, audit_jobs.institution_profile),
    "institution_name_conflicts": (SQL.INSTITUTION_NAME_CONFLICTS_SQL, audit_jobs.institution_name_conflicts),
    "pairing_census": (SQL.PAIRING_CENSUS_SQL, audit_jobs.pairing_census),
    "feed_overview": (SQL.FEED_OVERVIEW_SQL, audit_jobs.feed_overview),
    "redelivery_ledger": (SQL.REDELIVERY_LEDGER_SQL, quality_jobs.redelivery_ledger),
    "ingest_lag_percentiles": (SQL.INGEST_LAG_PERCENTILES_SQL, audit_jobs.ingest_lag_percentiles),
    "source_freshness": (SQL.SOURCE_FRESHNESS_SQL, load_jobs.source_freshness),
    "party_requests_resolved": (SQL.PARTY_REQUESTS_RESOLVED_SQL, audit_jobs.party_requests_resolved),
    "raw_feed_load": (sinks_sql.RAW_FEED_LOAD_SQL, load_jobs.raw_feed_load),
    "compact_clustered_feed": (sinks_sql.COMPACT_CLUSTERED_FEED_SQL, load_jobs.compact_clustered_feed),
    "erase_parties": (sinks_sql.ERASE_PARTIES_SQL, load_jobs.erase_parties),
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, name):
    sql, fn = CASES[name]
    base = f"{data_root}/sf0.01"
    con = duckdb.connect()
    for t in ("raw_positions", "raw_transactions", "party_requests"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    expected = _rows(con.execute(sql).fetchall())
    got_df = fn(spark, base)
    got = _rows(tuple(r) for r in got_df.collect())
    assert len(got) == len(expected)
    assert got == expected
