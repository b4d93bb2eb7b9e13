"""Stays at the final stop, against a plain walk over each vehicle's reports."""

import random

from fleetpulse.operators.runs import peak_occupancy, stop_headways, terminal_layovers
from fleetpulse.plans import archive


def expected(rows):
    out, by = [], {}
    for r in sorted(set(rows), key=lambda r: (r[1], r[2], r[4], r[3])):
        if r[3] is not None and r[4] is not None:
            by.setdefault(r[0], []).append(r)
    for vehicle, own in by.items():
        i = 0
        while i < len(own):
            j = i
            while j < len(own) and own[j][3] == own[j][4] == own[i][4]:
                j += 1
            if j > i:
                after = own[j][1] if j < len(own) and own[j][4] != own[i][4] else None
                out.append((vehicle, own[i][4], own[i][1], own[j - 1][1], after, after and after - own[i][1]))
            i = max(j, i + 1)
    return sorted(out, key=str)


def test_random_trips(spark):
    chance = random.Random(8)
    rows = [(chance.choice("ab"), 1000 * t, f"g{t}", chance.choice([1, 2, 2, None]) if t % 9 == 0 else chance.choice([1, 2]),
             chance.choice([1, 1, 2])) for t in range(1, 300)]
    rows += rows[:20]
    plain = [(a, b, c, d, e) for a, b, c, d, e in rows if d is not None]
    reports = spark.createDataFrame([(*r, 1.0) for r in rows], "id string, lastupdate long, globalid string, "
                                    "laststopid int, finalstopid int, delay double")
    for limit in (2_000_000, 9):
        assert sorted(map(tuple, terminal_layovers(reports, max_key_rows=limit).collect()), key=str) == expected(plain)


def test_archive(spark, data_root):
    rows = archive.terminal_layovers(spark, f"{data_root}/odd").collect()
    assert rows and all(r.layover_ms is None or r.layover_ms >= r.departed - r.arrived for r in rows)


def test_peaks_and_headways_of_split_keys(spark, data_root):
    reports = archive.active_positions(spark, f"{data_root}/odd").filter("vtype is not null")
    stays = terminal_layovers(reports, key=("id", "vtype"))
    for of, rows in ((peak_occupancy, stays), (stop_headways, reports)):
        whole, split = (sorted(map(tuple, of(rows, max_key_rows=limit).collect()), key=str) for limit in (2_000_000, 50))
        assert whole and whole == split


def test_touching_stays_count_once(spark):
    stays = spark.createDataFrame([("a", 1, 2, 10, 20, 30), ("a", 1, 2, 30, 40, None), ("b", 1, 2, 40, 40, None),
                                   ("c", 1, 2, 41, 42, 50), ("c", 1, 3, 41, 42, 50)],
                                  "id string, stop int, vtype int, arrived long, departed long, next_started long")
    assert sorted(map(tuple, peak_occupancy(stays).collect())) == [(1, 2, 4, 2, 40), (1, 3, 1, 1, 41)]
