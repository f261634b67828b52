"""The raw-file jobs written as plain SQL over ``json_lines``, used by tests
to check the Spark jobs in DuckDB."""

from __future__ import annotations

from playstar.plans.star_sql import _WS, _cols
from playstar.schemas import LOG_DDL, SONG_DDL

_SQL_TYPES = {"STRING": "VARCHAR", "INT": "INTEGER", "BIGINT": "BIGINT", "DOUBLE": "DOUBLE"}


def _text(name: str) -> str:
    raw = f"json_extract_string(body, '$.\"{name}\"')"
    return f"(CASE WHEN trim({raw}, {_WS}) = '' THEN NULL ELSE {raw} END)"


def _typed_select(ddl: str) -> str:
    return ", ".join(f"CAST({_text(n)} AS {_SQL_TYPES[t]}) AS {n}" for n, t in _cols(ddl))


LIST_SOURCE_FILES_SQL = """
SELECT path, CASE WHEN starts_with(path, 'log_data/') THEN 'log'
                  WHEN starts_with(path, 'song_data/') THEN 'song' ELSE 'other' END AS feed,
  count(*) AS n_lines, sum(octet_length(encode(body)) + 1) AS n_bytes
FROM json_lines GROUP BY path"""

STAGE_EVENT_LOGS_SQL = f"""
SELECT * FROM (SELECT {_typed_select(LOG_DDL)} FROM json_lines
               WHERE starts_with(path, 'log_data/') AND body <> '') t
WHERE userId IS NOT NULL AND sessionId IS NOT NULL AND ts IS NOT NULL"""

STAGE_SONG_CATALOG_SQL = f"""
SELECT * FROM (SELECT {_typed_select(SONG_DDL)} FROM json_lines
               WHERE starts_with(path, 'song_data/') AND body <> '') t
WHERE song_id IS NOT NULL AND artist_id IS NOT NULL"""


def _bad_value() -> str:
    checks = []
    for name, typ in _cols(LOG_DDL):
        if typ != "STRING":
            checks.append(f"({_text(name)} IS NOT NULL AND TRY_CAST({_text(name)} AS "
                          f"{_SQL_TYPES[typ]}) IS NULL)")
    return " OR ".join(checks)


FIND_BAD_LOG_LINES_SQL = f"""
SELECT path, line_no, reason FROM (
  SELECT path, line_no,
    CASE WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'malformed'
         WHEN {_bad_value()} THEN 'bad_value'
         WHEN length({_text('level')}) > 4 OR length({_text('gender')}) > 1 THEN 'too_long'
    END AS reason
  FROM json_lines WHERE starts_with(path, 'log_data/') AND body <> '') t
WHERE reason IS NOT NULL"""
