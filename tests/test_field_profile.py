"""Fields of JSON messages, their types and when they were seen."""

from datetime import datetime, timezone

from fleetpulse.functions.fields import field_profile, message_fields


def test_fields_of_one_message():
    text = ' {"a": {"b": 1, "c": 1.0, "d": [{"x": 1}], "\\u0065": null}, "f": 1e3, "g": true, "h": {}} '
    assert message_fields(text) == {("a", "object"), ("a.b", "integer"), ("a.c", "decimal"), ("a.d", "array"),
                                    ("a.e", "null"), ("f", "decimal"), ("g", "boolean"), ("h", "object")}
    for other in (None, "", "  ", "[1]", "3", '{"a": 1} x', '{"a": NaN}', "{'a': 1}", '{"a": 1', '{"a": 01}'):
        assert message_fields(other) == set()


def test_counts_and_times(spark):
    def at(minute):
        return datetime(2026, 3, 2, 8, minute, tzinfo=timezone.utc)

    lines = spark.createDataFrame([('{"a": 1}', at(5)), ('{"a": 2}', at(3)), ('{"a": "x"}', at(9)), ("{", at(1)), (None, at(2))],
                                  "value string, landed_at timestamp").repartition(3)
    rows = field_profile(lines).selectExpr("path", "type", "messages", "minute(first_landed)", "minute(last_landed)")
    assert sorted(map(tuple, rows.collect())) == [("a", "integer", 2, 3, 5), ("a", "string", 1, 9, 9)]
    assert field_profile(lines.limit(0)).count() == 0
