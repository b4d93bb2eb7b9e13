"""Areas are matched by an equi-join on cells that fit them, whatever their sizes and the reports' places."""

import math

import pytest

from fleetpulse.operators.areas import reports_in_areas
from fleetpulse.plans import areas, areas_sql
from tests.compare import assert_same, duckdb_for

BOUNDS = "area_id long, lat_min double, lat_max double, lng_min double, lng_max double"


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job,sql", [(areas.area_report_counts, areas_sql.AREA_REPORT_COUNTS),
                                     (areas.area_visits, areas_sql.AREA_VISITS)])
def test_matches_sql(spark, data_root, job, sql):
    data_dir = f"{data_root}/odd"
    df = job(spark, data_dir)
    assert "NestedLoop" not in plan(df)
    assert_same(df, duckdb_for(data_dir), sql)


def test_areas_of_every_size_over_one_city(spark):
    places = [(54.6 + i / 400, 25.2 + (i * 7 % 40) / 400) for i in range(40)]
    places += [(-90.0, -180.0), (1e300, 0.0), (math.inf, 25.2), (None, 25.2), (math.nan, 25.2)]
    boxes = [(54.6, 54.6, 25.2, 25.2), (54.61, 54.62, 25.2, 25.3), (54.0, 55.0, 25.0, 26.0), (-90.0, 90.0, -180.0, 180.0),
             (-math.inf, math.inf, -math.inf, math.inf), (54.7, 54.6, 25.2, 25.3), (None, 55.0, 25.0, 26.0),
             (54.600001, 54.65, 25.2, 25.2000001)]
    reports = spark.createDataFrame([(i, *place) for i, place in enumerate(places)], "id long, lat double, lng double")
    table = spark.createDataFrame([(i, *box) for i, box in enumerate(boxes)], BOUNDS)
    inside = reports_in_areas(reports, table)
    assert "NestedLoop" not in plan(inside)
    expected = sorted((r, a) for r, (lat, lng) in enumerate(places) for a, box in enumerate(boxes)
                      if lat is not None and None not in box and box[0] <= lat <= box[1] and box[2] <= lng <= box[3])
    assert sorted((row["id"], row["area_id"]) for row in inside.collect()) == expected


def test_no_areas_give_no_rows(spark):
    reports = spark.createDataFrame([(1, 54.6, 25.2)], "id long, lat double, lng double")
    assert reports_in_areas(reports, spark.createDataFrame([], BOUNDS)).count() == 0
