"""Reference SQL (DuckDB dialect) for sinks whose result SQL can state exactly.

Views are named after the landed tables. A load or a compaction returns the
landed rows unchanged (as a multiset); erasure returns the position rows of
customers without an erase request.
"""

RAW_FEED_LOAD_SQL = """
SELECT * FROM raw_positions
"""

COMPACT_CLUSTERED_FEED_SQL = """
SELECT * FROM raw_positions
"""

# White space trimmed before comparing ids and kinds: space, tab, line feed, vertical tab, form feed, carriage return.
_WS = "(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"

ERASE_PARTIES_SQL = """
WITH erased AS (
    SELECT DISTINCT lower(trim(party_id, {ws})) AS party_key
    FROM party_requests
    WHERE lower(trim(request_kind, {ws})) = 'erase'
)
SELECT p.*
FROM raw_positions p
WHERE lower(trim(p.party_id, {ws})) NOT IN (SELECT party_key FROM erased)
""".format(ws=_WS)
