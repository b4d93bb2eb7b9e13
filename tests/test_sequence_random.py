"""Split sequences against a plain pandas computation on random reports."""

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetpulse.operators import cadence, delays
from tests.fixtures import T0, reports

# Made-up reports: three vehicles, times drawn with many ties, delays with nulls.
ROWS = st.lists(st.tuples(st.sampled_from(["0", "7", "9"]), st.integers(0, 40),
                          st.one_of(st.none(), st.integers(-3, 3))), min_size=1, max_size=60)


def brute_gaps(rows, n=10):
    df = pd.DataFrame(rows, columns=["id", "t", "d", "g"])
    out = set()
    for vid, grp in df.groupby("id"):
        grp = grp.sort_values(["t", "g", "d"], na_position="first", kind="mergesort")
        times = list(grp["t"])
        for i in range(n - 1, len(times)):
            w = times[i - n + 1: i + 1]
            gaps = [b - a for a, b in zip(w, w[1:])]
            out.add((vid, i + 1, w[1], w[-1], min(gaps), max(gaps)))
    return out


def brute_changes(rows):
    df = pd.DataFrame(rows, columns=["id", "t", "d", "g"]).dropna(subset=["d"])
    out = set()
    for vid, grp in df.groupby("id"):
        grp = grp.sort_values(["t", "g", "d"], kind="mergesort")
        ds = list(grp["d"])
        for i in range(1, len(ds)):
            out.add((vid, i + 1, ds[i - 1] - ds[i]))
    return out


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ROWS)
def test_split_sequences_match_pandas(spark, raw):
    rows = [(vid, T0 + 1000 * t, None if d is None else float(d), f"{{G{i % 5}}}")
            for i, (vid, t, d) in enumerate(raw)]
    df = reports(spark, [dict(id=v, lastupdate=t, delay=d, globalid=g) for v, t, d, g in rows])
    for limit in (3, None):
        got = {(r.id, r.seq, r.datetime_from, r.datetime_to, r.min_interval, r.max_interval)
               for r in cadence.gap_extremes(df, max_key_rows=limit).collect()}
        assert got == brute_gaps(rows)
        changes = {(r.id, r.seq, r.improvement)
                   for r in delays.delay_changes(df, max_key_rows=limit).collect()}
        assert changes == brute_changes(rows)
