"""Decoding single feed lines: types, dirt and the outcome of each line."""

import pytest

from fleetpulse.functions import decode
from fleetpulse.functions.activity import is_active
from fleetpulse.schema import FEED_LINE_SCHEMA

# Made-up feed lines for the test; values are invented.
GOOD = ('{"geometry": {"spatialReference": {"wkid": 4326}, "x": 17.25, "y": 49.5}, '
        '"attributes": {"id": "42", "vtype": 2, "ltype": 2, "bearing": 90.5, "lineid": 7, '
        '"linename": "7", "routeid": 700, "course": "12", "lf": "true", "delay": 3, '
        '"laststopid": 10, "finalstopid": 11, "isinactive": "false", '
        '"lastupdate": 1772409615004, "globalid": "{AB}"}}')

CASES = [
    (GOOD, "ok"),
    ("", "blank"),
    ("   \t", "blank"),
    ('{"geometry": {"x": 17.2', "malformed"),
    ("[1, 2]", "malformed"),
    ("null", "malformed"),
    ("{}", "no_id"),
    ('{"attributes": {"id": "1", "vtype": "2", "lastupdate": 1, "isinactive": "false"}}',
     "malformed"),
    ('{"attributes": {"id": "1", "lastupdate": "1772409615004", "isinactive": "false"}}',
     "malformed"),
    ('{"attributes": {"id": "1", "vtype": 2.0, "lastupdate": 1, "isinactive": "false"}}',
     "malformed"),
    ('{"attributes": {"id": 17, "lastupdate": 1, "isinactive": true}}', "ok"),
    ('{"attributes": {"id": "1", "lastupdate": 1}}', "no_activity"),
    ('{"attributes": {"id": "1", "isinactive": "false"}}', "no_time"),
    ('{"geometry": null, "attributes": {"id": "1", "lastupdate": 1, "isinactive": "x", '
     '"speed": 30.0, "note": "' + "n" * 5000 + '"}, "type": "Feature"}', "ok"),
    (GOOD + "]}", "malformed"),
    (GOOD + '],"x":[{}', "malformed"),
    (GOOD + ',{"attributes": {}}', "malformed"),
    (GOOD + " junk", "malformed"),
    (GOOD + " \t", "ok"),
    (GOOD.replace('"42"', "[1]"), "malformed"),
    (GOOD.replace('"42"', '{"a": 1}'), "malformed"),
    (GOOD.replace('"42"', "01"), "malformed"),
]


def lines_df(spark, values):
    rows = [(i, f"f{i}.json", 1, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, FEED_LINE_SCHEMA)


def test_outcomes(spark):
    got = {r.line_id: r.outcome
           for r in decode.decode_lines(lines_df(spark, [c[0] for c in CASES])).collect()}
    assert [got[i] for i in range(len(CASES))] == [c[1] for c in CASES]


def test_good_line_fields(spark):
    r = decode.parse_reports(lines_df(spark, [GOOD])).first()
    assert (r.id, r.vtype, r.lat, r.lng, r.delay, r.lastupdate, r.lf) == (
        "42", 2, 49.5, 17.25, 3.0, 1772409615004, "true")


def test_numbers_and_booleans_in_text_fields_keep_their_json_text(spark):
    r = decode.parse_reports(lines_df(spark, [CASES[10][0]])).first()
    assert (r.id, r.isinactive) == ("17", "true")


@pytest.mark.parametrize("written,text", [
    ('"[1]"', "[1]"), ('"[]"', "[]"), ('"{}x"', "{}x"), ('"{\\"a\\": 1}"', '{"a": 1}'), ("1.50", "1.50"), ("1e3", "1e3"),
    ("123456789012345678901234567890", "123456789012345678901234567890"), ("false", "false"), ('"1.50"', "1.50"), ("null", None),
    ('"\\"id\\": 5"', '"id": 5')])
def test_text_fields_keep_what_is_written(spark, written, text):
    first, second = decode.parse_reports(lines_df(spark, [GOOD.replace('"42"', written), GOOD.replace('"12"', written + " ")])).collect()
    assert (first.id, second.id, second.course) == (text, "42", text)


def test_escapes_are_decoded(spark):
    line = '{"attributes": {"id": "1", "linename": "N\\u00e1m\\u011bst\\u00ed"}}'
    assert decode.parse_reports(lines_df(spark, [line])).first().linename == "Náměstí"


@pytest.mark.parametrize("value,active", [("false", True), ("", True), (" true", True),
                                          ("true", False), ("TRUE", False), ("True", False),
                                          (None, False)])
def test_activity(spark, value, active):
    df = spark.createDataFrame([(value,)], "isinactive string")
    assert df.select(is_active("isinactive").alias("a")).first().a is active


def test_rejects_keep_the_line_unchanged(spark):
    rejected = decode.rejected_lines(decode.decode_lines(lines_df(spark, ["  ", "{bad"])))
    assert sorted((r.value, r.reason) for r in rejected.collect()) == [
        ("  ", "blank"), ("{bad", "malformed")]
