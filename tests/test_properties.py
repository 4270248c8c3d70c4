"""Properties checked against brute-force Python: scans, chunked aggregates and the bucketed window join.

Inputs are random but seeded, with one hot key holding a third of the rows,
copies of records, null values and several chunks per key.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from keyflow.operators.joins import window_outer_join
from keyflow.operators.scan import offset_chunk, prefix_scan
from helpers import log, rows

SEEDS = [1, 2, 3]
WORDS = ["apple", "Ant", "straße", "", "x-y", "émile", "😀", "ﬂy"]


def random_records(seed: int, n: int = 120):
    """(key, value, partition, offset, seconds) with a hot key, copies and out-of-order times."""
    rnd = random.Random(seed)
    out, next_offset = [], [0, 0]
    for _ in range(n):
        p = rnd.randint(0, 1)
        key = "hot" if rnd.random() < 1 / 3 else rnd.choice(["a", "b", "c", "d"])
        out.append((key, rnd.choice(WORDS), p, next_offset[p], rnd.uniform(0, 60)))
        next_offset[p] += rnd.randint(1, 3)
    out += rnd.sample(out, n // 10)
    rnd.shuffle(out)
    return out


@pytest.mark.parametrize("seed", SEEDS)
def test_prefix_scan_matches_brute_force(spark, seed):
    data = random_records(seed)
    df = log(spark, "t", data)
    out = prefix_scan(df, ["key"], ["offset", "partition"], offset_chunk("offset", 8),
                      sums={"n": F.lit(1).cast("long")},
                      maxes={"longest": F.struct(F.length("value"), F.col("offset"))},
                      concats={"text": (F.upper("value"), "-")}, dedup=["partition", "offset"])
    got = {(r["partition"], r["offset"]): (r["n"], r["longest"][1], r["text"]) for r in out.collect()}
    distinct = sorted(set(data), key=lambda r: (r[3], r[2]))
    expected, seen = {}, {}
    for key, value, p, o, _ in distinct:
        hist = seen.setdefault(key, [])
        hist.append((len(value), o, value.upper()))
        expected[(p, o)] = (len(hist), max(hist)[1], "-".join(h[2] for h in hist))
    assert got == expected


@pytest.mark.parametrize("seed", SEEDS)
def test_window_outer_join_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    keys = ["K", "K", "K", "L", None]
    left = [(rnd.choice(keys), f"l{i}", 0, i, rnd.uniform(0, 40)) for i in range(40)]
    right = [(rnd.choice(keys), f"r{i}", 0, i, rnd.uniform(0, 40)) for i in range(30)]
    left[0] = ("K", "l0", 0, 0, 20.0)
    right.append(("K", "edge", 0, 99, 25.0))
    out = window_outer_join(log(spark, "l", left), log(spark, "r", right), 5).collect()
    got = sorted((r["l_offset"], r["r_offset"]) for r in out if r["l_offset"] is not None and r["r_offset"] is not None)
    pairs = sorted((lo, ro) for lk, _, _, lo, lt in left for rk, _, _, ro, rt in right
                   if lk is not None and lk == rk and abs(lt - rt) <= 5 + 1e-9)
    assert got == pairs
    lonely_l = {r["l_offset"] for r in out if r["r_offset"] is None}
    lonely_r = {r["r_offset"] for r in out if r["l_offset"] is None}
    assert lonely_l == {lo for _, _, _, lo, _ in left} - {p[0] for p in pairs}
    assert lonely_r == {ro for _, _, _, ro, _ in right} - {p[1] for p in pairs}
