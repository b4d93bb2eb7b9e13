"""Plain SQL (DuckDB dialect) stating what the area jobs return, over views ``positions`` and ``areas``."""

from fleetpulse.plans.archive_sql import ACTIVE

# Active reports paired with every area holding them (edges inclusive).
INSIDE = f"""
SELECT a.id, a.lastupdate, a.delay, ar.area_id
FROM ({ACTIVE}) a JOIN areas ar
  ON a.lat BETWEEN ar.lat_min AND ar.lat_max AND a.lng BETWEEN ar.lng_min AND ar.lng_max
WHERE a.lat IS NOT NULL AND a.lng IS NOT NULL
"""

AREA_REPORT_COUNTS = f"""
SELECT ar.area_id, ar.name, coalesce(i.reports, 0) AS reports, coalesce(i.vehicles, 0) AS vehicles
FROM areas ar LEFT JOIN (SELECT area_id, count(*) AS reports, count(DISTINCT id) AS vehicles
                         FROM ({INSIDE}) x GROUP BY area_id) i USING (area_id)
"""

AREA_VISITS = f"""
SELECT area_id, id, min(lastupdate) AS first_seen, max(lastupdate) AS last_seen, count(*) AS reports
FROM ({INSIDE}) x GROUP BY area_id, id
"""

AREA_DELAY_EXTREMES = f"""
SELECT area_id, date_trunc('hour', make_timestamp(lastupdate * 1000)) AS hour,
       count(*) AS elements_len, min(delay) AS min_delay, max(delay) AS max_delay
FROM ({INSIDE}) x WHERE delay > 0 GROUP BY 1, 2
"""
