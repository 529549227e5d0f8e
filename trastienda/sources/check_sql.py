"""DuckDB reference queries that compute expected validation results from the file archive."""

from __future__ import annotations

from trastienda.sources.feeds import FEEDS

_REQUIRED_KEYS = " ".join(
    f"WHEN '{feed.name}' THEN {feed.required}" for feed in FEEDS.values()
)

FILE_RECORDS = """
    SELECT * EXCLUDE (elements),
           CASE WHEN len([e FOR e IN elements IF json_type(e) = 'OBJECT']) = len(elements)
                THEN elements END AS records
    FROM (SELECT * EXCLUDE (body), CASE json_type(try_cast(body AS JSON))
                     WHEN 'OBJECT' THEN [try_cast(body AS JSON)]
                     WHEN 'ARRAY' THEN json_extract(try_cast(body AS JSON), '$[*]') END AS elements
          FROM landed_files)"""

FILE_VALIDATION_RESULTS = f"""
    WITH keyed AS (
        SELECT *, flatten([json_keys(r) FOR r IN records]) AS present FROM ({FILE_RECORDS})),
    marked AS (
        SELECT file_id, drop_id, feed, len(records) AS record_count,
               [k FOR k IN CASE feed {_REQUIRED_KEYS} ELSE [] END IF k NOT IN present] AS absent,
               CASE WHEN records IS NULL THEN 'malformed' WHEN record_count = 0 THEN 'empty'
                    WHEN len(absent) > 0 THEN 'missing_keys' ELSE 'ok' END AS status
        FROM keyed)
    SELECT file_id, drop_id, feed, status, record_count,
           CASE WHEN status = 'missing_keys' THEN array_to_string(absent, ',') END AS missing_keys,
           bool_and(status = 'ok') OVER siblings
               AND list_has_all(list(feed) OVER siblings, {list(FEEDS)}) AS drop_accepted
    FROM marked WINDOW siblings AS (PARTITION BY drop_id)"""
