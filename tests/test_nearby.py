"""The distance join against all pairs, near the poles and the date line too."""

from __future__ import annotations

import math
import random

import pytest

from staylens.plans.nearby import EARTH_M, compare_nearby


@pytest.mark.parametrize("radius", [400.0, 30_000.0])
def test_comparables_match_all_pairs(spark, radius):
    rng, rows = random.Random(4), []
    for lat, lon in [(52.37, 4.9), (0.0, 179.9999), (0.0, -179.9999), (89.999, 10.0), (89.999, -170.0), (-33.0, 0.0)]:
        spread = math.degrees(radius / EARTH_M) * 2
        rows += [(0, "r", rng.randint(1, 2), min(lat + rng.uniform(-spread, spread), 90.0), lon + rng.uniform(-spread, spread), f"${rng.randint(0, 9)}")
                 for _ in range(25)]
    rows = [(i, *r[1:]) for i, r in enumerate(rows + rows[:3])] + [(900, "r", 1, None, 4.9, "$5")]
    df = spark.createDataFrame(rows, "id long, room_type string, accommodates long, latitude double, longitude double, price string")

    def far(a, b):
        (p, q), (s, t) = (map(math.radians, x[3:5]) for x in (a, b))
        return 2 * EARTH_M * math.asin(min(1, math.sqrt(math.sin((p - s) / 2) ** 2 + math.cos(p) * math.cos(s) * math.sin((q - t) / 2) ** 2)))

    kept = [r for r in rows if r[5] != "$0"]
    got = {r["id"]: r["comparables"] for r in compare_nearby(df, radius).collect()}
    assert got == {a[0]: sum(a[0] != b[0] and a[2] == b[2] and None not in (a[3], b[3]) and far(a, b) <= radius for b in kept) for a in kept}
