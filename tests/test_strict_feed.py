"""Lines that only look like messages, feeds without usable or without bad lines, and console output.

All messages are made up for the test.
"""

import pytest

from fleetpulse.functions import decode
from fleetpulse.operators.sequence import PART, sequence
from fleetpulse.schema import FEED_LINE_SCHEMA
from fleetpulse.sources.sinks import print_lines

GOOD = '{"attributes": {"id": "7", "lastupdate": 1000, "isinactive": "false", "delay": 2, "globalid": "{A-1}"}}'
BAD = [GOOD + " more", GOOD + GOOD, GOOD + "," + GOOD, GOOD.replace('"', "'"), GOOD.replace("2,", "NaN,"),
       GOOD.replace("2,", '"NaN",'), GOOD.replace("2,", '"Infinity",'), GOOD.replace('"7"', '{"a": 1}'), GOOD.replace('"7"', "[1]"),
       GOOD.replace('"7"', "{}"), "[" + GOOD + "]", "null", "5"]


def feed(spark, values):
    rows = [(i, f"f{i}", 1, None, value) for i, value in enumerate(values)]
    return spark.createDataFrame(rows, FEED_LINE_SCHEMA)


@pytest.mark.parametrize("value", BAD)
def test_rejected(spark, value):
    assert [r.outcome for r in decode.decode_lines(feed(spark, [value, GOOD])).orderBy("line_id").collect()] == ["malformed", "ok"]


def test_all_lines_are_printed(spark, capsys):
    print_lines(spark.range(50).selectExpr("concat('line ', id) as line"))
    assert capsys.readouterr().out.split("\n")[:-1] == [f"line {i}" for i in range(50)]


def test_a_stray_time_leaves_pieces_even(spark):
    rows = spark.range(20_000).selectExpr("'0' as id", "if(id = 0, 0, 1000000000 + id) as lastupdate")
    sizes = [r["count"] for r in sequence(rows, "id", ["lastupdate"], max_key_rows=1000).df.groupBy(PART).count().collect()]
    assert len(sizes) == 20 and max(sizes) < 1300
