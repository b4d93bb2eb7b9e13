"""Sequence jobs give the same rows when busy vehicles are split into time pieces."""

import pytest

from fleetpulse.plans import archive, archive_sql, feed, feed_sql
from fleetpulse.session import HOT_KEY_ROWS_KEY
from tests.compare import assert_same, duckdb_for

CASES = [
    (archive.delay_changes, archive_sql.DELAY_CHANGES),
    (archive.delay_changes_holdback, archive_sql.DELAY_CHANGES_HOLDBACK),
    (archive.latest_improvements, archive_sql.LATEST_IMPROVEMENTS),
    (archive.gap_extremes, archive_sql.GAP_EXTREMES),
    (archive.final_stop_arrivals, archive_sql.FINAL_STOP_ARRIVALS),
    (archive.trip_summary, archive_sql.TRIP_SUMMARY),
    (feed.out_of_order_reports, feed_sql.OUT_OF_ORDER_REPORTS),
    (feed.late_reports, feed_sql.LATE_REPORTS),
]


@pytest.fixture
def tiny_pieces(spark):
    # Every vehicle with more than 50 rows (and the whole fleet) counts as hot.
    spark.conf.set(HOT_KEY_ROWS_KEY, "50")
    yield
    spark.conf.unset(HOT_KEY_ROWS_KEY)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_split_keys_match_sql_statement(spark, data_root, tiny_pieces, job, sql):
    data_dir = f"{data_root}/odd"
    assert_same(job(spark, data_dir), duckdb_for(data_dir), sql)


def test_split_plan_has_pieces(spark, data_root, tiny_pieces):
    df = archive.report_gaps(spark, f"{data_root}/odd")
    assert "_part" in df._jdf.queryExecution().analyzed().toString()
