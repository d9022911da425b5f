"""Reference SQL (DuckDB dialect) for audits whose result SQL can state exactly.

Each constant computes the same table as the audit of the same name over views
named after the landed tables (``raw_positions``, ``raw_transactions``,
``party_requests``). Tests run them on DuckDB and compare with the Spark jobs.
"""

ACCOUNTS_PER_PARTY_HISTOGRAM_SQL = """
SELECT n_accounts, count(*) AS n_parties
FROM (SELECT party_id, count(DISTINCT account_id) AS n_accounts FROM raw_positions GROUP BY party_id)
GROUP BY n_accounts
"""

INSTITUTION_PROFILE_SQL = """
WITH names AS (
    SELECT institution_id, institution_name, count(*) AS n FROM raw_positions GROUP BY ALL
), top_name AS (
    SELECT institution_id, arg_min(institution_name, (-n, institution_name)) AS institution_name
    FROM names GROUP BY institution_id
)
SELECT p.institution_id, t.institution_name, count(*) AS n_records,
       count(DISTINCT party_id) AS n_parties, count(DISTINCT snapshot_id) AS n_syncs,
       min(TRY_CAST(snapshot_created_at AS TIMESTAMP)) AS first_sync,
       max(TRY_CAST(snapshot_created_at AS TIMESTAMP)) AS last_sync
FROM raw_positions p JOIN top_name t USING (institution_id)
GROUP BY p.institution_id, t.institution_name
"""

INSTITUTION_NAME_CONFLICTS_SQL = """
WITH pairs AS (
    SELECT institution_id, institution_name, count(*) AS n_rows
    FROM (SELECT institution_id, institution_name FROM raw_positions
          UNION ALL SELECT institution_id, institution_name FROM raw_transactions)
    WHERE institution_name IS NOT NULL
    GROUP BY ALL
)
SELECT institution_id, institution_name, n_rows,
       count(*) OVER (PARTITION BY institution_id) AS n_names
FROM pairs
QUALIFY n_names > 1
"""

PAIRING_CENSUS_SQL = """
SELECT product_family, n_balances, n_detail, count(*) AS n_lots
FROM (
    SELECT snapshot_id, investment_id, max(lower(investment_type)) AS product_family,
           count(*) FILTER (WHERE payload_kind = 'balances') AS n_balances,
           count(*) FILTER (WHERE payload_kind = 'detail') AS n_detail
    FROM raw_positions GROUP BY snapshot_id, investment_id
)
GROUP BY ALL
"""

FEED_OVERVIEW_SQL = """
WITH feeds AS (
    SELECT 'positions' AS feed, party_id, connection_id, account_id, snapshot_id, snapshot_created_at, ingested_at
    FROM raw_positions
    UNION ALL
    SELECT 'transactions', party_id, connection_id, account_id, snapshot_id, snapshot_created_at, ingested_at
    FROM raw_transactions
), per_sync AS (
    SELECT feed, snapshot_id, count(*) AS n FROM feeds GROUP BY ALL
)
SELECT f.feed, count(*) AS n_rows,
       min(TRY_CAST(snapshot_created_at AS TIMESTAMP)) AS first_sync,
       max(TRY_CAST(snapshot_created_at AS TIMESTAMP)) AS last_sync,
       min(TRY_CAST(ingested_at AS TIMESTAMP)) AS first_arrival,
       max(TRY_CAST(ingested_at AS TIMESTAMP)) AS last_arrival,
       count(DISTINCT party_id) AS n_parties, count(DISTINCT connection_id) AS n_connections,
       count(DISTINCT account_id) AS n_accounts, count(DISTINCT snapshot_id) AS n_snapshots,
       count(*) / count(DISTINCT snapshot_id) AS rows_per_snapshot_avg,
       (SELECT max(n) FROM per_sync s WHERE s.feed = f.feed) AS rows_per_snapshot_max
FROM feeds f
GROUP BY f.feed
"""

REDELIVERY_LEDGER_SQL = """
SELECT payload_kind, snapshot_id, investment_id, ts AS ingested_at, newest_ingested_at
FROM (
    SELECT payload_kind, snapshot_id, investment_id, TRY_CAST(ingested_at AS TIMESTAMP) AS ts,
           max(TRY_CAST(ingested_at AS TIMESTAMP)) OVER k AS newest_ingested_at,
           row_number() OVER (k ORDER BY TRY_CAST(ingested_at AS TIMESTAMP) DESC) AS rn
    FROM raw_positions
    WINDOW k AS (PARTITION BY payload_kind, snapshot_id, investment_id)
)
WHERE rn > 1
"""

INGEST_LAG_PERCENTILES_SQL = """
SELECT institution_id, count(*) AS n_rows,
       quantile_cont(lag_minutes, 0.5) AS p50_minutes,
       quantile_cont(lag_minutes, 0.95) AS p95_minutes
FROM (
    SELECT institution_id,
           (epoch_us(TRY_CAST(ingested_at AS TIMESTAMP)) - epoch_us(TRY_CAST(snapshot_created_at AS TIMESTAMP)))
               / 60000000.0 AS lag_minutes
    FROM raw_positions
)
WHERE lag_minutes IS NOT NULL
GROUP BY institution_id
"""

SOURCE_FRESHNESS_SQL = """
WITH newest AS (
    SELECT 'positions' AS feed, max(TRY_CAST(ingested_at AS TIMESTAMP)) AS newest_arrival FROM raw_positions
    UNION ALL
    SELECT 'transactions', max(TRY_CAST(ingested_at AS TIMESTAMP)) FROM raw_transactions
), aged AS (
    SELECT feed, newest_arrival,
           CAST(trunc((epoch_us(TIMESTAMP '2026-07-09 00:00:00') - epoch_us(newest_arrival)) / 60000000.0) AS BIGINT)
               AS age_minutes
    FROM newest
)
SELECT feed, newest_arrival, age_minutes,
       CASE WHEN age_minutes IS NULL OR age_minutes >= 360 THEN 'error'
            WHEN age_minutes >= 60 THEN 'warn' ELSE 'ok' END AS status
FROM aged
"""

# White space trimmed from request fields: space, tab, line feed, vertical tab, form feed, carriage return.
_WS = "(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"

PARTY_REQUESTS_RESOLVED_SQL = """
WITH known AS (
    SELECT DISTINCT lower(trim(party_id, {ws})) AS party_key FROM raw_positions
    UNION
    SELECT DISTINCT lower(trim(party_id, {ws})) FROM raw_transactions
), r AS (
    SELECT request_id, lower(trim(party_id, {ws})) AS party_key,
           lower(trim(request_kind, {ws})) AS kind, requested_at
    FROM party_requests
)
SELECT r.request_id, r.party_key, r.kind, r.requested_at,
       k.party_key IS NOT NULL AS known,
       row_number() OVER (PARTITION BY r.party_key, r.kind ORDER BY r.requested_at, r.request_id) = 1
           AS first_request
FROM r LEFT JOIN known k USING (party_key)
""".format(ws=_WS)
