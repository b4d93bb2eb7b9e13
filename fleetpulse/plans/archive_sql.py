"""Plain SQL (DuckDB dialect) stating what the archive jobs return, over a view named ``positions``.

Each constant states in plain SQL what the matching job in ``archive.py``
returns; the test suite runs both and compares the rows.
"""

# Active reports: isinactive present and, lower-cased untrimmed, not 'true'.
ACTIVE = "SELECT * FROM positions WHERE isinactive IS NOT NULL AND lower(isinactive) <> 'true'"

ACTIVE_POSITIONS = ACTIVE

AREA_POSITIONS_WORLD = f"""
SELECT id, vtype, lat, lng, delay, isinactive, lastupdate, globalid, received_at
FROM ({ACTIVE}) a
WHERE lat BETWEEN -180.0 AND 180.0 AND lng BETWEEN -180.0 AND 180.0
"""

FINAL_STOP_POSITIONS = f"""
SELECT id, vtype, laststopid, finalstopid, lastupdate, received_at
FROM ({ACTIVE}) a WHERE vtype = 2 AND laststopid = finalstopid
"""

DELAYED_POSITIONS = f"""
SELECT id, delay, lastupdate, globalid, received_at FROM ({ACTIVE}) a WHERE delay > 0
"""

# Active reports with a delay, numbered per vehicle in event order.
_SEQ_DELAY = f"""
SELECT *, row_number() OVER w AS seq, lag(delay) OVER w AS previous_delay,
       count(*) OVER (PARTITION BY id) AS n
FROM ({ACTIVE}) a WHERE delay IS NOT NULL
WINDOW w AS (PARTITION BY id ORDER BY lastupdate, globalid NULLS FIRST, delay NULLS FIRST)
"""

DELAY_CHANGES = f"""
SELECT id, CAST(seq AS INTEGER) AS seq, lastupdate, previous_delay, delay AS current_delay,
       previous_delay - delay AS improvement
FROM ({_SEQ_DELAY}) s WHERE seq >= 2
"""

DELAY_CHANGES_HOLDBACK = f"""
SELECT id, CAST(seq AS INTEGER) AS seq, lastupdate, previous_delay, delay AS current_delay,
       previous_delay - delay AS improvement
FROM ({_SEQ_DELAY}) s WHERE seq >= 2 AND seq <= n - 2
"""

IMPROVING_CHANGES = f"SELECT * FROM ({DELAY_CHANGES}) c WHERE improvement > 0"

LATEST_IMPROVEMENTS = f"""
SELECT id, lastupdate, previous_delay, delay AS current_delay, previous_delay - delay AS improvement,
       CAST(row_number() OVER (ORDER BY previous_delay - delay DESC, id) AS INTEGER) AS rank
FROM ({_SEQ_DELAY}) s WHERE seq = n AND seq >= 2 AND previous_delay - delay > 0
"""

RANKED_IMPROVEMENTS = f"""
SELECT id, seq, lastupdate, improvement,
       make_timestamp((lastupdate - lastupdate % 10000) * 1000) AS bucket_start,
       CAST(row_number() OVER (PARTITION BY lastupdate - lastupdate % 10000
                               ORDER BY improvement DESC, id, seq) AS INTEGER) AS rank
FROM ({IMPROVING_CHANGES}) c
"""

_SEQ_TIME = f"""
SELECT *, row_number() OVER w AS seq, lag(lastupdate) OVER w AS prev_time
FROM ({ACTIVE}) a
WINDOW w AS (PARTITION BY id ORDER BY lastupdate, globalid NULLS FIRST, delay NULLS FIRST)
"""

REPORT_GAPS = f"""
SELECT id, CAST(seq AS INTEGER) AS seq, lastupdate, lastupdate - prev_time AS gap_ms
FROM ({_SEQ_TIME}) s WHERE seq >= 2
"""

GAP_EXTREMES = f"""
SELECT id, CAST(seq AS INTEGER) AS seq, span_start, datetime_from, datetime_to, min_interval,
       max_interval
FROM (
  SELECT id, seq, lag(lastupdate, 9) OVER w AS span_start, lag(lastupdate, 8) OVER w AS datetime_from,
         lastupdate AS datetime_to,
         min(gap) OVER (w ROWS BETWEEN 8 PRECEDING AND CURRENT ROW) AS min_interval,
         max(gap) OVER (w ROWS BETWEEN 8 PRECEDING AND CURRENT ROW) AS max_interval
  FROM (SELECT *, lastupdate - prev_time AS gap FROM ({_SEQ_TIME}) s) g
  WINDOW w AS (PARTITION BY id ORDER BY seq)
) x WHERE seq >= 10
"""

# Windows of 180 s sliding by 10 s: a report at t is in the 18 windows starting at
# floor(t / 10000) * 10000 - i * 10000 for i in 0..17.
DELAY_EXTREMES = f"""
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 180000) * 1000) AS window_end,
       CAST(count(*) AS INTEGER) AS elements_len, min(delay) AS min_delay, max(delay) AS max_delay
FROM (SELECT delay, (lastupdate - lastupdate % 10000) - i * 10000 AS ws
      FROM ({ACTIVE}) a, range(18) r(i) WHERE delay > 0) x
GROUP BY ws
"""

LINE_DELAY_EXTREMES = f"""
SELECT lineid, make_timestamp(ws * 1000) AS window_start,
       make_timestamp((ws + 180000) * 1000) AS window_end,
       CAST(count(*) AS INTEGER) AS elements_len, min(delay) AS min_delay, max(delay) AS max_delay
FROM (SELECT lineid, delay, (lastupdate - lastupdate % 10000) - i * 10000 AS ws
      FROM ({ACTIVE}) a, range(18) r(i) WHERE delay > 0 AND lineid IS NOT NULL) x
GROUP BY lineid, ws
"""

VEHICLE_DELAY_SUMMARY = f"""
SELECT id, count(*) AS reports, min(lastupdate) AS first_update, max(lastupdate) AS last_update,
       count(*) FILTER (WHERE delay > 0) AS delayed, min(delay) AS min_delay,
       max(delay) AS max_delay, avg(delay) AS mean_delay
FROM ({ACTIVE}) a GROUP BY id
"""

VEHICLE_GAP_SUMMARY = f"""
SELECT id, count(*) AS gaps, min(gap_ms) AS min_gap_ms, max(gap_ms) AS max_gap_ms,
       avg(gap_ms) AS mean_gap_ms
FROM ({REPORT_GAPS}) g GROUP BY id
"""

SILENT_PERIODS = f"""
SELECT id, prev_time AS silent_from, lastupdate AS silent_to, lastupdate - prev_time AS silence_ms
FROM ({_SEQ_TIME}) s WHERE seq >= 2 AND lastupdate - prev_time > 180000
"""

FLEET_ACTIVITY_PER_MINUTE = f"""
SELECT date_trunc('minute', make_timestamp(lastupdate * 1000)) AS minute, count(*) AS reports,
       count(DISTINCT id) AS vehicles
FROM ({ACTIVE}) a GROUP BY 1
"""

TOP_DELAYED_VEHICLES_HOURLY = f"""
SELECT hour, CAST(rank AS INTEGER) AS rank, id, max_delay FROM (
  SELECT hour, id, max_delay,
         row_number() OVER (PARTITION BY hour ORDER BY max_delay DESC, id) AS rank
  FROM (SELECT date_trunc('hour', make_timestamp(lastupdate * 1000)) AS hour, id,
               max(delay) AS max_delay
        FROM ({ACTIVE}) a WHERE delay IS NOT NULL GROUP BY 1, 2) m
) r WHERE rank <= 10
"""

FINAL_STOP_ARRIVALS = f"""
WITH s AS (
  SELECT *, coalesce(laststopid = finalstopid, false) AS at_stop,
         row_number() OVER w AS seq
  FROM ({ACTIVE}) a WHERE vtype = 2
  WINDOW w AS (PARTITION BY id ORDER BY lastupdate, globalid NULLS FIRST, delay NULLS FIRST)
), f AS (
  SELECT *, lag(at_stop) OVER (PARTITION BY id ORDER BY seq) AS prev_at,
            lag(finalstopid) OVER (PARTITION BY id ORDER BY seq) AS prev_final FROM s
), r AS (
  SELECT *, sum(CASE WHEN at_stop AND (prev_at IS NULL OR NOT prev_at
                                       OR prev_final IS DISTINCT FROM finalstopid)
                     THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY seq) AS run
  FROM f
)
SELECT id, CAST(min(finalstopid) AS INTEGER) AS stop, min(lastupdate) AS arrived,
       max(lastupdate) AS departed, count(*) AS reports
FROM r WHERE at_stop GROUP BY id, run
"""

TRIP_SUMMARY = f"""
WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastupdate, globalid NULLS FIRST,
                                                      delay NULLS FIRST) AS seq
  FROM ({ACTIVE}) a WHERE finalstopid IS NOT NULL
), f AS (
  SELECT *, lag(finalstopid) OVER (PARTITION BY id ORDER BY seq) AS prev_final FROM s
), r AS (
  SELECT *, sum(CASE WHEN prev_final IS NULL OR prev_final <> finalstopid THEN 1 ELSE 0 END)
            OVER (PARTITION BY id ORDER BY seq) AS trip
  FROM f
)
SELECT id, min(lastupdate) AS started, max(lastupdate) AS ended,
       CAST(min(finalstopid) AS INTEGER) AS final_stop, count(*) AS reports,
       arg_max_null(delay, seq) AS end_delay,
       coalesce(bool_or(laststopid = finalstopid), false) AS reached
FROM r GROUP BY id, trip
"""

STOP_HEADWAYS = """
WITH r AS (
  SELECT *, lag(lineid) OVER w AS line0, lag(finalstopid) OVER w AS final0, lag(laststopid) OVER w AS last0
  FROM positions
  WHERE lower(isinactive) <> 'true' AND lineid IS NOT NULL AND finalstopid IS NOT NULL AND laststopid IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY lastupdate, globalid NULLS FIRST, delay NULLS FIRST, lineid, finalstopid, laststopid)
)
SELECT lineid, finalstopid, laststopid AS stop, id, lastupdate AS passed_at, lag(id) OVER p AS previous_id,
       lastupdate - lag(lastupdate) OVER p AS headway_ms
FROM r
WHERE (lineid, finalstopid, laststopid) IS DISTINCT FROM (line0, final0, last0)
WINDOW p AS (PARTITION BY lineid, finalstopid, laststopid ORDER BY lastupdate, id)
"""

TERMINAL_PEAK_OCCUPANCY = """
WITH r AS (
  SELECT id, vtype, finalstopid AS stop, lastupdate AS moment, laststopid = finalstopid AS stands,
         row_number() OVER w AS n, lag(laststopid = finalstopid) OVER w AS stood, lag(finalstopid) OVER w AS stop0,
         lead(finalstopid) OVER w AS next_stop, lead(lastupdate) OVER w AS next_at
  FROM positions
  WHERE lower(isinactive) <> 'true' AND vtype IS NOT NULL AND finalstopid IS NOT NULL AND laststopid IS NOT NULL
  WINDOW w AS (PARTITION BY id, vtype ORDER BY lastupdate, globalid NULLS FIRST, delay NULLS FIRST, finalstopid, laststopid)
), numbered AS (
  SELECT *, sum(CASE WHEN stood AND stop0 = stop THEN 0 ELSE 1 END) OVER (PARTITION BY id, vtype ORDER BY n) AS stay
  FROM r WHERE stands
), stays AS (
  SELECT id, vtype, any_value(stop) AS stop, min(moment) AS arrived,
         max(CASE WHEN next_stop <> stop THEN next_at ELSE moment END) AS until
  FROM numbered GROUP BY id, vtype, stay
), present AS (
  SELECT a.stop, a.vtype, a.arrived AS moment, count(DISTINCT b.id) AS vehicles
  FROM (SELECT DISTINCT stop, vtype, arrived FROM stays) a
  JOIN stays b ON a.stop = b.stop AND a.vtype = b.vtype AND a.arrived BETWEEN b.arrived AND b.until
  GROUP BY ALL
)
SELECT stop, vtype, stays, max(vehicles) AS peak_vehicles, arg_min(moment, (-vehicles, moment)) AS peak_at
FROM present JOIN (SELECT stop, vtype, count(*) AS stays FROM stays GROUP BY ALL) USING (stop, vtype)
GROUP BY ALL
"""

LINE_SECTION_DELAYS = """
WITH r AS (
  SELECT *, row_number() OVER w AS n, lag(lineid) OVER w AS line0, lag(finalstopid) OVER w AS final0, lag(laststopid) OVER w AS last0
  FROM positions
  WHERE lower(isinactive) <> 'true' AND lineid IS NOT NULL AND finalstopid IS NOT NULL AND laststopid IS NOT NULL
    AND delay IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY lastupdate, globalid NULLS FIRST, delay, lineid, finalstopid, laststopid)
), sections AS (
  SELECT lineid, finalstopid, last0 AS from_stop, laststopid AS to_stop, (lineid, finalstopid) = (line0, final0) AS same_trip,
         delay - lag(delay) OVER p AS gain, lastupdate - lag(lastupdate) OVER p AS ms
  FROM r WHERE (lineid, finalstopid, laststopid) IS DISTINCT FROM (line0, final0, last0)
  WINDOW p AS (PARTITION BY id ORDER BY n)
)
SELECT lineid, finalstopid, from_stop, to_stop, count(*) AS passes, avg(gain) AS mean_gain, avg(ms) AS mean_ms
FROM sections WHERE same_trip AND from_stop <> finalstopid GROUP BY ALL
"""
