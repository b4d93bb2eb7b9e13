"""The five tasks on small hand-built inputs, with their expected lines."""

from fleetpulse.operators import cadence, delays
from tests.fixtures import T0, reports


def lines(df, order=None):
    if order:
        df = df.orderBy(*order)
    return [r.line for r in df.select("line").collect()]


def _task3_rows():
    rows = [dict(id="2000", lastupdate=T0 + 100, delay=0.0),
            dict(id="2001", lastupdate=T0 + 100, delay=0.0)]
    for vid, step in (("3001", 1), ("3002", 2), ("3003", 3)):
        for i in range(4):
            rows.append(dict(id=vid, lastupdate=T0 + 5000 * i, delay=float(20 - step * i)))
    return rows


def test_task3_all_pairs_and_latest(spark):
    df = reports(spark, _task3_rows())
    assert delays.improving_changes(df).count() == 9
    latest = delays.latest_improvements(df).orderBy("rank").collect()
    assert [(r.id, r.improvement, r.previous_delay, r.current_delay, r.rank) for r in latest] == [
        ("3003", 3.0, 14.0, 11.0, 1), ("3002", 2.0, 16.0, 14.0, 2), ("3001", 1.0, 18.0, 17.0, 3)]


def test_task3_signs_and_ties(spark):
    rows = [dict(id="9", lastupdate=T0, delay=0.0), dict(id="9", lastupdate=T0 + 1, delay=-1.0),
            dict(id="9", lastupdate=T0 + 2, delay=-1.0), dict(id="9", lastupdate=T0 + 3, delay=5.0),
            dict(id="8", lastupdate=T0 + 3, delay=1.0), dict(id="8", lastupdate=T0 + 4, delay=0.0)]
    ranked = delays.rank_improvements(delays.improving_changes(reports(spark, rows)))
    got = [(r.id, r.seq, r.improvement, r.rank) for r in ranked.orderBy("rank").collect()]
    # Both reductions are 1.0 in the same bucket: ties go to the smaller id.
    assert got == [("8", 2, 1.0, 1), ("9", 2, 1.0, 2)]


def test_task5_uneven_gaps_slide(spark):
    times = [0, 1000, 3000, 3000, 10000, 11000, 12000, 20000, 21000, 21500, 40000, 40100]
    rows = [dict(id="7", lastupdate=T0 + t) for t in times]
    got = cadence.gap_extremes(reports(spark, rows)).orderBy("seq").collect()
    for r in got:
        window = times[r.seq - 10: r.seq]
        gaps = [b - a for a, b in zip(window, window[1:])]
        assert (r.min_interval, r.max_interval) == (min(gaps), max(gaps))
        assert r.datetime_from == T0 + window[1] and r.span_start == T0 + window[0]
    assert [r.seq for r in got] == [10, 11, 12]


def test_inactive_values(spark):
    from fleetpulse.operators.filters import active_only
    values = ["false", "true", "TRUE", "True", " true", "", None, "False"]
    df = reports(spark, [dict(isinactive=v) for v in values])
    kept = sorted((r.isinactive for r in active_only(df).collect()), key=str)
    assert kept == sorted(["false", " true", "", "False"], key=str)


def test_validation_quarantines_or_fails(spark):
    import pytest
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    from fleetpulse.operators.filters import task_field_rejects, validated
    df = reports(spark, [dict(id="1", lat=None, lng=16.0), dict(id="2"),
                         dict(id="3", vtype=None, laststopid=None)])
    assert [r.id for r in validated(df, 1).collect()] == ["2", "3"]
    rejects = sorted((r.id, r.task, r.missing) for r in task_field_rejects(df).collect())
    assert rejects == [("1", 1, "lat"), ("3", 2, "vtype,laststopid")]
    with pytest.raises((PySparkException, Py4JJavaError), match="report lacks lat"):
        validated(df, 1, strict=True).collect()
