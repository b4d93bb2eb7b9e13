"""Result lines on their way to the console."""

import lzma
import random
from base64 import b64decode

import pyarrow as pa

from fleetpulse.sources.sinks import _pack, _packed, _unpack


def test_lines_travel_compressed():
    lines = [f"id: {n % 600} | vtype: 2 | delay: {n % 17}.0 | laststop: {n % 90}" for n in range(5000)]
    (batch,) = _packed(iter([pa.RecordBatch.from_pydict({"line": lines}), pa.RecordBatch.from_pydict({"line": pa.array([], pa.string())})]))
    (rows,), (block,) = batch.column("rows").to_pylist(), batch.column("block").to_pylist()
    assert _unpack(rows, b64decode(block)).split("\n")[:-1] == lines
    assert len(block) * 8 < sum(map(len, lines))


def test_positions_travel_in_few_bytes():
    some = random.Random(5)
    # Made up for the test: positions and bearings without any pattern.
    lines = [f"id: {some.randrange(10**some.randrange(1, 5)):6} | lat: {some.uniform(49, 50):.4f} | lng: {some.uniform(17, 18):.4f} | "
             f"bearing: {some.uniform(0, 360):5.1f} | " for _ in range(10_000)]
    rows, block = _pack(lines)
    assert _unpack(rows, block) == "".join(f"{line}\n" for line in lines)
    assert len(block) < 0.75 * len(lzma.compress("\n".join(lines).encode(), preset=1))


def test_odd_lines_come_back_whole():
    for lines in (["", "|", "a | b\0", "\u00ff | \n| x"], ["x" * 100_000 + " | y", *["a | b"] * 1000], [""]):
        assert _unpack(*_pack(lines)) == "".join(f"{line}\n" for line in lines)
