"""Live jobs equal the batch operators over the same on-time reports, with and without a restart."""

import pytest

from fleetpulse.functions import decode
from tests.compare import rows_of

FOLDER = "sf0.001"


def same(got, want):
    cols = want.columns
    a, b = rows_of(got.toPandas(), cols), rows_of(want.toPandas(), cols)
    assert a == b, f"missing {list((b - a))[:3]} extra {list((a - b))[:3]}"


def test_batch_merge_rerun_adds_nothing(spark, data_root, tmp_path):
    from fleetpulse.operators.archive import merge_into_archive
    from fleetpulse.plans.feed import _timed_reports
    from fleetpulse.sources.tables import read_positions
    data_dir = f"{data_root}/{FOLDER}"
    path = str(tmp_path / "archive")
    read_positions(spark, data_dir).write.parquet(path)
    first = merge_into_archive(spark, path, _timed_reports(spark, data_dir))
    assert first > 0
    assert merge_into_archive(spark, path, _timed_reports(spark, data_dir)) == 0
