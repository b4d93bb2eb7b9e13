"""Physical plans: no shuffle for the filters, no Python in batch jobs, filters at the scan."""

import pytest

from fleetpulse.plans import archive, areas, feed

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [archive.active_positions, archive.area_positions,
                                 archive.final_stop_positions, archive.delayed_positions])
def test_filters_need_no_shuffle(spark, sf_dir, job):
    assert "Exchange" not in plan_of(job(spark, sf_dir))


@pytest.mark.parametrize("job", [archive.delay_changes, archive.gap_extremes,
                                 archive.delay_extremes, archive.trip_summary,
                                 areas.area_report_counts, feed.parse_reports,
                                 feed.unique_feed_reports, feed.out_of_order_reports])
def test_batch_jobs_stay_in_the_jvm(spark, sf_dir, job):
    plan = plan_of(job(spark, sf_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_rectangle_and_activity_reach_the_scan(spark, sf_dir):
    plan = plan_of(archive.area_positions(spark, sf_dir, 49.5, 49.6, 17.2, 17.3))
    assert "GreaterThanOrEqual(lat,49.5)" in plan and "IsNotNull(isinactive)" in plan


def test_windows_aggregate_panes_before_fanning_out(spark, sf_dir):
    plan = plan_of(archive.delay_extremes(spark, sf_dir))
    # Partial and final aggregation on both sides of the pane fan-out.
    assert plan.count("HashAggregate") >= 4 and "Generate" in plan
