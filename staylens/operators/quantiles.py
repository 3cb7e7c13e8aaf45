"""Exact quantiles of large tables without gathering a column in one task.

A sketch brackets each wanted order statistic; one more pass counts the values below
the bracket and inside it.  Each such round leaves a few thousandths of the rows.
Once a bracket holds few enough values, they are sorted and the right one is taken.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Up to so many values of a column are sorted in one place.
AT_ONCE = 20_000
#: A sketch's ranks are off by at most one in so many.
ACCURACY = 10_000


def _value(column: str) -> Column:
    return F.col(column).cast("double")


def order_statistics(df: DataFrame, counts: dict[str, int], ranks: list[tuple[str, int]],
                     at_once: int = AT_ONCE, accuracy: int = ACCURACY) -> dict[tuple[str, int], float]:
    """The values of the given (column, rank) pairs, ranks from 0 over non-null values.

    ``counts`` holds each column's number of non-null values.
    """
    found: dict[tuple[str, int], float] = {}
    # For each pair still open: the bracket's ends, which lie outside it, the number
    # of values up to its lower end, and of those inside.
    brackets = {pair: (None, None, 0, counts[pair[0]]) for pair in ranks}

    def inside(column: str, low: float | None, high: float | None) -> Column:
        x = _value(column)
        above = F.lit(True) if low is None else x > F.lit(low)
        return F.when(above & (F.lit(True) if high is None else x < F.lit(high)), x)

    while wide := {p: b for p, b in brackets.items() if b[3] > at_once}:
        cuts = df.agg(*[F.percentile_approx(inside(p[0], low, high), [
            min(max((p[1] - below) / size + side * 2 / accuracy, 0.0), 1.0) for side in (-1, 1)], accuracy).alias(str(i))
            for i, (p, (low, high, below, size)) in enumerate(wide.items())]).first()
        sizes = df.agg(*[count.alias(f"{name}{i}") for i, p in enumerate(wide) for name, count in (
            ("under", F.count_if(_value(p[0]) < F.lit(cuts[i][0]))), ("low", F.count_if(_value(p[0]) == F.lit(cuts[i][0]))),
            ("inside", F.count(inside(p[0], *cuts[i]))), ("high", F.count_if(_value(p[0]) == F.lit(cuts[i][1]))))]).first()
        for i, (p, (low, high, below, size)) in enumerate(wide.items()):
            (first, last), under = cuts[i], sizes[f"under{i}"]
            start = under + sizes[f"low{i}"]
            end = start + sizes[f"inside{i}"]
            after = end + (sizes[f"high{i}"] if first < last else 0)
            if under <= p[1] < start or end <= p[1] < after:  # however often a value repeats
                found[p] = first if p[1] < start else last
                del brackets[p]
            elif p[1] < under:
                brackets[p] = (low, first, below, under - below)
            elif p[1] < end:
                brackets[p] = (first, last, start, end - start)
            else:
                brackets[p] = (last, high, after, below + size - after)
    if brackets:
        rest = df.agg(*[F.get(F.sort_array(F.collect_list(inside(p[0], low, high))), F.lit(p[1] - below)).alias(str(i))
                        for i, (p, (low, high, below, _)) in enumerate(brackets.items())]).first()
        found |= {p: rest[i] for i, p in enumerate(brackets)}
    return found


def quantiles(df: DataFrame, columns: list[str], shares: list[float], at_once: int = AT_ONCE,
              accuracy: int = ACCURACY) -> dict[str, list[float | None]]:
    """Exact quantiles of each column, interpolated between order statistics.

    Nulls are left out; a column without values gives nulls.
    """
    counts = df.agg(*[F.count(_value(c)).alias(c) for c in columns]).first().asDict()
    if max(counts.values(), default=0) <= at_once:
        return {} if not columns else df.agg(*[F.percentile(_value(c), shares).alias(c) for c in columns]).first().asDict()
    places = {c: [q * (counts[c] - 1) for q in shares] for c in columns if counts[c]}
    ranks = sorted({(c, r) for c, at in places.items() for x in at for r in (math.floor(x), math.ceil(x))})
    values = order_statistics(df, counts, ranks, at_once, accuracy)

    def between(column: str, x: float) -> float:
        low, high = (values[column, r] for r in (math.floor(x), math.ceil(x)))
        return low if low == high else (math.ceil(x) - x) * low + (x - math.floor(x)) * high

    return {c: [between(c, x) for x in places[c]] if c in places else [None] * len(shares) for c in columns}
