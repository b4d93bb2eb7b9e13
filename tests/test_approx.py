"""Approximate distinct counts and delay quantiles against exact values."""

import math

from pyspark.sql import functions as F

from fleetpulse.operators.filters import active_only
from fleetpulse.plans import archive, archive_sql, areas, areas_sql
from fleetpulse.sources.tables import read_positions
from tests.compare import duckdb_for

EXACT_WINDOW_VEHICLES = f"""
SELECT make_timestamp(ws * 1000) AS window_start, count(*) AS reports, count(DISTINCT id) AS vehicles
FROM (SELECT id, (lastupdate - lastupdate % 10000) - i * 10000 AS ws
      FROM ({archive_sql.ACTIVE}) a, range(18) r(i)) x
GROUP BY ws
"""

EXACT_AREA_VEHICLES = f"""
SELECT area_id, date_trunc('hour', make_timestamp(lastupdate * 1000)) AS hour,
       count(*) AS reports, count(DISTINCT id) AS vehicles
FROM ({areas_sql.INSIDE}) x GROUP BY 1, 2
"""


def _check(estimates, exact, keys):
    want = {tuple(r[k] for k in keys): (r["reports"], r["vehicles"]) for _, r in exact.iterrows()}
    errors = []
    for _, r in estimates.iterrows():
        key = tuple(r[k] for k in keys)
        reports, vehicles = want.pop(key)
        assert r["reports"] == reports
        errors.append(abs(r["vehicles_est"] - vehicles) / vehicles)
    assert not want
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def _naive(pdf, col):
    pdf[col] = pdf[col].dt.tz_localize(None) if getattr(pdf[col].dt, "tz", None) else pdf[col]
    return pdf


def test_window_vehicle_estimates(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    est = _naive(archive.approx_active_vehicles_window(spark, data_dir).toPandas(), "window_start")
    exact = duckdb_for(data_dir).sql(EXACT_WINDOW_VEHICLES).df()
    _check(est, exact, ["window_start"])


def test_area_vehicle_estimates(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    est = _naive(areas.approx_vehicles_per_area(spark, data_dir).toPandas(), "hour")
    exact = duckdb_for(data_dir).sql(EXACT_AREA_VEHICLES).df()
    _check(est, exact, ["area_id", "hour"])


def test_delay_quantile_ranks(spark, data_root):
    """Each estimate's rank lies within 1% of the exact rank of its quantile."""
    data_dir = f"{data_root}/sf0.01"
    got = archive.approx_delay_quantiles_by_line(spark, data_dir).collect()
    rows = (active_only(read_positions(spark, data_dir))
            .filter(F.col("lineid").isNotNull() & F.col("delay").isNotNull())
            .select("lineid", F.date_trunc("hour", F.timestamp_millis("lastupdate")).alias("hour"),
                    "delay").toPandas())
    groups = {k: sorted(g["delay"]) for k, g in rows.groupby(["lineid", "hour"])}
    assert len(groups) == len(got)
    for r in got:
        values = groups[(r.lineid, r.hour)]
        n = len(values)
        assert r.reports == n and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact = math.ceil(q * n)
            first = values.index(v) + 1
            last = n - values[::-1].index(v)
            assert first - 0.01 * n <= exact <= last + 0.01 * n
