"""Plain SQL (DuckDB dialect) stating what the feed jobs return, over a view named ``feed_lines``.

``DECODED`` states the decoding rules in SQL: a line is blank, malformed (not a
JSON object, or a report field of the wrong JSON type), or decoded into the 17
report columns with an outcome.
"""

# JSON types accepted per report field kind.
_STRING_OK = "('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN', 'NULL')"
_INT_OK = "('BIGINT', 'UBIGINT', 'NULL')"
_DOUBLE_OK = "('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')"

_STRING_FIELDS = ["id", "linename", "course", "lf", "isinactive", "globalid"]
_INT_FIELDS = ["vtype", "ltype", "lineid", "routeid", "laststopid", "finalstopid"]
_DOUBLE_FIELDS = ["bearing", "delay"]


def _type(path: str) -> str:
    return f"coalesce(json_type(js, '{path}'), 'NULL')"


_CHECKS = " AND ".join(
    [f"{_type('$.attributes.' + f)} IN {_STRING_OK}" for f in _STRING_FIELDS]
    + [f"{_type('$.attributes.' + f)} IN {_INT_OK}" for f in _INT_FIELDS]
    + [f"({_type('$.attributes.' + f)} = 'NULL' OR "
       f"TRY_CAST(json_extract(js, '$.attributes.{f}') AS INTEGER) IS NOT NULL)"
       for f in _INT_FIELDS]
    + [f"{_type('$.attributes.lastupdate')} IN {_INT_OK}"]
    + [f"{_type('$.attributes.' + f)} IN {_DOUBLE_OK}" for f in _DOUBLE_FIELDS]
    + [f"{_type('$.geometry.' + f)} IN {_DOUBLE_OK}" for f in ("x", "y")]
    + [f"{_type('$.geometry')} IN ('OBJECT', 'NULL')",
       f"{_type('$.attributes')} IN ('OBJECT', 'NULL')"])


def _string(f: str) -> str:
    return (f"CASE WHEN json_type(js, '$.attributes.{f}') = 'VARCHAR' "
            f"THEN json_extract_string(js, '$.attributes.{f}') "
            f"WHEN json_type(js, '$.attributes.{f}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') "
            f"THEN CAST(json_extract(js, '$.attributes.{f}') AS VARCHAR) END")


_COLUMNS = {
    "id": _string("id"),
    "vtype": "CAST(json_extract(js, '$.attributes.vtype') AS INTEGER)",
    "ltype": "CAST(json_extract(js, '$.attributes.ltype') AS INTEGER)",
    "lat": "CAST(json_extract(js, '$.geometry.y') AS DOUBLE)",
    "lng": "CAST(json_extract(js, '$.geometry.x') AS DOUBLE)",
    "bearing": "CAST(json_extract(js, '$.attributes.bearing') AS DOUBLE)",
    "lineid": "CAST(json_extract(js, '$.attributes.lineid') AS INTEGER)",
    "linename": _string("linename"),
    "routeid": "CAST(json_extract(js, '$.attributes.routeid') AS INTEGER)",
    "course": _string("course"),
    "lf": _string("lf"),
    "delay": "CAST(json_extract(js, '$.attributes.delay') AS DOUBLE)",
    "laststopid": "CAST(json_extract(js, '$.attributes.laststopid') AS INTEGER)",
    "finalstopid": "CAST(json_extract(js, '$.attributes.finalstopid') AS INTEGER)",
    "isinactive": _string("isinactive"),
    "lastupdate": "CAST(json_extract(js, '$.attributes.lastupdate') AS BIGINT)",
    "globalid": _string("globalid"),
}

_REPORT_LIST = ", ".join(_COLUMNS)

_CLASSIFIED = f"""
SELECT *, CASE WHEN regexp_matches(value, '^\\s*$') THEN 'blank'
               WHEN js IS NULL OR json_type(js) <> 'OBJECT' THEN 'malformed'
               WHEN NOT ({_CHECKS}) THEN 'malformed' END AS early
FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS js FROM feed_lines) v
"""

DECODED = f"""
SELECT line_id, file_name, landed_at, value, {', '.join(f'CASE WHEN early IS NULL THEN {e} END AS {c}' for c, e in _COLUMNS.items())},
       coalesce(early, CASE WHEN {_COLUMNS['id']} IS NULL THEN 'no_id'
                            WHEN {_COLUMNS['lastupdate']} IS NULL THEN 'no_time'
                            WHEN {_COLUMNS['isinactive']} IS NULL THEN 'no_activity'
                            ELSE 'ok' END) AS outcome
FROM ({_CLASSIFIED}) c
"""

READ_FEED = "SELECT line_id, file_name, line_no, landed_at, value FROM feed_lines"

PARSE_REPORTS = f"""
SELECT line_id, {_REPORT_LIST} FROM ({DECODED}) d WHERE outcome NOT IN ('blank', 'malformed')
"""

FEED_REJECTS = f"""
SELECT line_id, file_name, value, outcome AS reason FROM ({DECODED}) d WHERE outcome <> 'ok'
"""

ACTIVE_FEED_REPORTS = f"""
SELECT line_id, {_REPORT_LIST} FROM ({DECODED}) d
WHERE outcome = 'ok' AND lower(isinactive) <> 'true'
"""

FEED_VALIDATION_SUMMARY = f"""
SELECT date_trunc('hour', landed_at) AS hour, outcome, count(*) AS lines
FROM ({DECODED}) d GROUP BY 1, 2
"""

_TIMED = f"""
SELECT * FROM ({DECODED}) d WHERE outcome NOT IN ('blank', 'malformed')
  AND id IS NOT NULL AND lastupdate IS NOT NULL
"""

UNIQUE_FEED_REPORTS = f"""
SELECT first_line.line_id, first_line.file_name, first_line.landed_at, {_REPORT_LIST},
       CAST(copies AS INTEGER) AS copies
FROM (SELECT {_REPORT_LIST}, min({{'landed_at': landed_at, 'line_id': line_id,
                                  'file_name': file_name}}) AS first_line,
             count(*) AS copies
      FROM ({_TIMED}) t GROUP BY ALL) g
"""

TASK_FIELD_REJECTS = f"""
SELECT * FROM (
  SELECT line_id, 1 AS task, id, concat_ws(',', CASE WHEN lat IS NULL THEN 'lat' END,
                                          CASE WHEN lng IS NULL THEN 'lng' END) AS missing
  FROM ({ACTIVE_FEED_REPORTS}) a
  UNION ALL
  SELECT line_id, 2, id, concat_ws(',', CASE WHEN vtype IS NULL THEN 'vtype' END,
                                   CASE WHEN laststopid IS NULL THEN 'laststopid' END,
                                   CASE WHEN finalstopid IS NULL THEN 'finalstopid' END)
  FROM ({ACTIVE_FEED_REPORTS}) a
  UNION ALL
  SELECT line_id, 3, id, CASE WHEN delay IS NULL THEN 'delay' ELSE '' END FROM ({ACTIVE_FEED_REPORTS}) a
  UNION ALL
  SELECT line_id, 4, id, CASE WHEN delay IS NULL THEN 'delay' ELSE '' END FROM ({ACTIVE_FEED_REPORTS}) a
) x WHERE missing <> ''
"""

# Largest event time landed strictly before each report, in landing order.
OUT_OF_ORDER_REPORTS = f"""
SELECT line_id, id, lastupdate, landed_at, behind_ms FROM (
  SELECT *, max(lastupdate) OVER (PARTITION BY id ORDER BY landed_at, line_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - lastupdate AS behind_ms
  FROM ({_TIMED}) t
) x WHERE behind_ms > 0
"""

LATE_REPORTS = f"""
SELECT line_id, id, lastupdate, landed_at, ahead_ms, lag_ms FROM (
  SELECT *, max(lastupdate) OVER (ORDER BY landed_at, line_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - lastupdate AS ahead_ms,
         epoch_us(landed_at) // 1000 - lastupdate AS lag_ms
  FROM ({DECODED}) d WHERE outcome NOT IN ('blank', 'malformed') AND lastupdate IS NOT NULL
) x WHERE ahead_ms > 20000
"""

TWO_DAY_GAP_EXTREMES = f"""
WITH r AS (
  SELECT id, lastupdate, globalid, delay FROM positions
  WHERE id IS NOT NULL AND lastupdate IS NOT NULL AND isinactive IS NOT NULL
    AND lower(isinactive) <> 'true'
  UNION ALL
  SELECT id, lastupdate, globalid, delay FROM ({ACTIVE_FEED_REPORTS}) a
), s AS (
  SELECT *, row_number() OVER w AS seq, lastupdate - lag(lastupdate) OVER w AS gap
  FROM r WINDOW w AS (PARTITION BY id ORDER BY lastupdate, globalid NULLS FIRST, delay NULLS FIRST)
)
SELECT id, CAST(seq AS INTEGER) AS seq, datetime_from, datetime_to, min_interval, max_interval FROM (
  SELECT id, seq, lag(lastupdate, 8) OVER w AS datetime_from, lastupdate AS datetime_to,
         min(gap) OVER (w ROWS BETWEEN 8 PRECEDING AND CURRENT ROW) AS min_interval,
         max(gap) OVER (w ROWS BETWEEN 8 PRECEDING AND CURRENT ROW) AS max_interval
  FROM s WINDOW w AS (PARTITION BY id ORDER BY seq)
) x WHERE seq >= 10
"""

_NULL_SAFE_SAME = " AND ".join(f"n.{c} IS NOT DISTINCT FROM p.{c}" for c in _COLUMNS)

# The archive after merging the feed: every archive row, plus the earliest landing of
# each feed report that the archive does not hold (all 17 columns, nulls equal).
ARCHIVE_FEED_REPORTS = f"""
SELECT {_REPORT_LIST}, received_at FROM positions
UNION ALL
SELECT {_REPORT_LIST}, first_line.landed_at AS received_at
FROM (SELECT {_REPORT_LIST}, min({{'landed_at': landed_at, 'line_id': line_id}}) AS first_line
      FROM ({_TIMED}) t GROUP BY ALL) n
WHERE NOT EXISTS (SELECT 1 FROM positions p WHERE {_NULL_SAFE_SAME})
"""

# Each vehicle's newest report over the archive and the feed.
LATEST_VEHICLE_STATE = f"""
SELECT id, vtype, lat, lng, delay, laststopid, finalstopid, isinactive, lastupdate, globalid,
       received_at, source
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastupdate DESC, globalid DESC NULLS LAST,
                                  delay DESC NULLS LAST, source_rank DESC,
                                  received_at DESC NULLS LAST, line_id DESC NULLS LAST) AS r
  FROM (SELECT {_REPORT_LIST}, received_at, 'archive' AS source, 0 AS source_rank,
               CAST(NULL AS BIGINT) AS line_id FROM positions
        UNION ALL
        SELECT {_REPORT_LIST}, landed_at AS received_at, 'feed' AS source, 1 AS source_rank, line_id
        FROM ({_TIMED}) t) u
) x WHERE r = 1
"""

DAILY_LINE_REPORT = f"""
WITH fed AS ({PARSE_REPORTS}), r AS (
  SELECT * EXCLUDE (received_at) FROM positions
  UNION
  SELECT * EXCLUDE (line_id) FROM (SELECT * FROM fed)
), days AS (
  SELECT CAST(make_timestamp(lastupdate * 1000) AS DATE) AS service_date, lineid, count(DISTINCT id) AS vehicles,
         count(*) AS reports, count(*) FILTER (delay > 0) AS delayed, avg(delay) AS mean_delay
  FROM r
  WHERE id IS NOT NULL AND lastupdate IS NOT NULL AND lower(isinactive) <> 'true' AND lineid IS NOT NULL AND delay IS NOT NULL
  GROUP BY ALL
)
SELECT d.*, e.mean_delay AS previous_mean_delay
FROM days d LEFT JOIN days e ON e.lineid = d.lineid AND e.service_date = d.service_date - 1
"""
