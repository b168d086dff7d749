"""Exact and approximate quantiles without gathering a column in one task.

Spark's exact ``percentile``/``median`` aggregates merge a map of every
distinct value into a single task. Here an exact quantile is found in a few
distributed passes instead:

1. count the non-missing values of each expression;
2. for expressions with more than ``exact_limit`` values, bracket each target
   rank with ``percentile_approx`` and verify the bracket by counting the
   values below and inside it, narrowing again until it holds at most
   ``exact_limit`` values (or a single repeated value);
3. inside each bracket, count rows per distinct value and take running sums
   to read off the value at the target rank.

Every pass is an aggregation with map-side combining, so hot values cost no
more than rare ones, and the largest group ever sorted is bounded by
``exact_limit`` distinct values. Only per-target scalars reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10_000
DEFAULT_EXACT_LIMIT = 2_000_000
#: More than the places that one expression's values are told apart by.
_PLACES = 1 << 20
#: Bounds of one expression that are written out as conditions.
_FEW_BOUNDS = 16


@dataclass(frozen=True)
class _Bracket:
    name: str
    lo: float
    hi: float
    below: int
    within: int


def count_values(df: DataFrame, exprs: dict[str, Column]) -> dict[str, int]:
    """Number of non-NULL values of each expression, in one pass."""
    if not exprs:
        return {}
    names = list(exprs)
    row = df.agg(*[F.count(exprs[n]).alias(f"c{i}") for i, n in enumerate(names)]).first()
    return {n: int(row[f"c{i}"]) for i, n in enumerate(names)}


def values_at_ranks(df: DataFrame, exprs: dict[str, Column], ranks: dict[str, Sequence[int]],
                    counts: dict[str, int], *, accuracy: int = DEFAULT_ACCURACY,
                    exact_limit: int = DEFAULT_EXACT_LIMIT) -> dict[tuple[str, int], float]:
    """The value at each 0-based ascending rank of each expression.

    ``exprs`` maps a name to a double expression whose NULLs are skipped;
    ``counts`` holds the non-NULL counts from :func:`count_values`. Ranks
    must lie in ``[0, count)``.
    """
    targets = sorted({(n, int(r)) for n, rs in ranks.items() for r in rs})
    for n, r in targets:
        if not 0 <= r < counts[n]:
            raise ValueError(f"rank {r} outside [0, {counts[n]}) for {n!r}")
    brackets: dict[tuple[str, int], _Bracket] = {}
    pending = []
    for n, r in targets:
        b = _Bracket(n, -math.inf, math.inf, 0, counts[n])
        brackets[(n, r)] = b
        if counts[n] > exact_limit:
            pending.append((n, r))

    while pending:
        pending = _narrow(df, exprs, brackets, pending, accuracy, exact_limit)

    result: dict[tuple[str, int], float] = {}
    to_select: dict[tuple[str, float, float, int], list[int]] = {}
    for (n, r), b in brackets.items():
        if b.lo == b.hi:
            result[(n, r)] = b.lo
        else:
            to_select.setdefault((n, b.lo, b.hi, b.below), []).append(r)
    if to_select:
        result.update(_select(df, exprs, to_select))
    return result


def _narrow(df, exprs, brackets, pending, accuracy, exact_limit):
    """One round of approximate bracketing followed by a verifying count.

    All ranks in one bracket share a sketch, and neighbouring ones their
    proposed ends. The ends part the old bracket in five: each end value on its
    own, and what lies below, between and above them. The counts tell which part
    holds a rank, so a round always gets on, even beside a very frequent value.
    """
    margin = 3.0 / accuracy
    runs: dict[_Bracket, list[list[int]]] = {}
    for key in sorted(pending):
        own = runs.setdefault(brackets[key], [])
        if own and key[1] == own[-1][-1] + 1:
            own[-1].append(key[1])
        else:
            own.append([key[1]])
    sketches = []
    for i, (b, own) in enumerate(runs.items()):
        inside = F.when(exprs[b.name].between(F.lit(b.lo), F.lit(b.hi)), exprs[b.name])
        share = [((run[0] - b.below + 0.5) / b.within - margin, (run[-1] - b.below + 0.5) / b.within + margin) for run in own]
        sketches.append(F.percentile_approx(inside, [min(max(q, 0.0), 1.0) for pair in share for q in pair], accuracy).alias(f"a{i}"))
    found = df.agg(*sketches).first()
    proposals = [(b, run, *found[i][2 * k:2 * k + 2]) for i, (b, own) in enumerate(runs.items()) for k, run in enumerate(own)]

    ends: dict[str, set[float]] = {}
    for b, _, lo, hi in proposals:
        ends.setdefault(b.name, set()).update((lo, hi))
    counted = _count_around(df, exprs, ends)

    still = []
    for b, run, lo, hi in proposals:
        (below_lo, to_lo), (below_hi, to_hi) = counted[b.name, lo], counted[b.name, hi]
        parts = [(lo, lo, below_lo, to_lo), (hi, hi, below_hi, to_hi),
                 (math.nextafter(lo, math.inf), math.nextafter(hi, -math.inf), to_lo, below_hi),
                 (b.lo, math.nextafter(lo, -math.inf), b.below, below_lo),
                 (math.nextafter(hi, math.inf), b.hi, to_hi, b.below + b.within)]
        for r in run:
            first, last, begin, end = next(part for part in parts if part[2] <= r < part[3])
            brackets[(b.name, r)] = _Bracket(b.name, first, last, begin, end - begin)
            if end - begin > exact_limit and first != last:
                still.append((b.name, r))
    return still


def _place(value: Column, bounds: Sequence[tuple[float, bool]]) -> Column:
    """How many of the sorted ``bounds`` a value passes, found by halving.

    ``(x, False)`` is passed by ``x`` and all above it, ``(x, True)`` only by what is above.
    """
    def between(first: int, last: int) -> Column:
        if first == last:
            return F.lit(first)
        middle = (first + last) // 2
        x, above = bounds[middle]
        passed = value > F.lit(x) if above else value >= F.lit(x)
        return F.when(passed, between(middle + 1, last)).otherwise(between(first, middle))

    return between(0, len(bounds))


def _passed_by(value: float, bounds: Sequence[tuple[float, bool]]) -> int:
    return sum(value > x or (value == x and not above) for x, above in bounds)


def _looked_up(values: DataFrame, bounds: dict[str, list[tuple[float, bool]]]) -> tuple[DataFrame, dict[str, Column]]:
    """The places of whole columns among many bounds each, for which :func:`_place` makes code too long to be compiled."""
    starts = {c: sorted({(math.nextafter(x, math.inf) if above else x) + 0.0 for x, above in own} - {math.inf, -math.inf})
              for c, own in bounds.items()}
    values = Bucketizer(splitsArray=[[-math.inf, *own, math.inf] for own in starts.values()], inputCols=list(starts),
                        outputCols=[f"{c}_range" for c in starts], handleInvalid="keep").transform(values)
    places = {}
    for c, own in bounds.items():
        passed = [_passed_by(x, own) for x in (math.nextafter(starts[c][0], -math.inf), *starts[c])]
        places[c] = (F.when(F.isnan(c), len(own)).when(F.col(c) == math.inf, _passed_by(math.inf, own))
                      .when(F.col(c) == -math.inf, _passed_by(-math.inf, own))
                      .otherwise(F.get(F.lit(passed), F.col(f"{c}_range").cast("int"))))
    return values, places


def _placed(df: DataFrame, exprs: dict[str, Column], bounds: dict[str, list[tuple[float, bool]]]) -> DataFrame:
    """``(c, place, v)``: every non-NULL value of the ``c``-th expression in ``bounds``, with its place."""
    # Adding 0 makes -0.0 equal to 0.0, which a search in a table tells apart.
    values = df.select(*[(exprs[n].cast("double") + F.lit(0.0)).alias(f"v{c}") for c, n in enumerate(bounds)])
    own = {f"v{c}": own for c, own in enumerate(bounds.values())}
    places = {c: _place(F.col(c), few) for c, few in own.items() if len(few) <= _FEW_BOUNDS}
    if many := {c: x for c, x in own.items() if c not in places}:
        values, found = _looked_up(values, many)
        places |= found
    cells = [F.struct(F.lit(c).alias("c"), places[v].alias("place"), F.col(v).alias("v")) for c, v in enumerate(own)]
    # NULLs go after the reshaping: filtering the array itself is never compiled and takes longer than all the rest.
    return values.select(F.inline(F.array(*cells))).where(F.col("v").isNotNull())


def _count_around(df: DataFrame, exprs: dict[str, Column], ends: dict[str, set[float]]) -> dict[tuple[str, float], tuple[int, int]]:
    """For each of an expression's ``ends``, how many values are below it and how many are not above it."""
    bounds = {n: [(x, above) for x in sorted(xs) for above in (False, True)] for n, xs in ends.items()}
    found = {(r["c"], r["place"]): r["count"] for r in _placed(df, exprs, bounds).groupBy("c", "place").count().collect()}
    out = {}
    for c, (n, own) in enumerate(bounds.items()):
        failing = list(accumulate(found.get((c, place), 0) for place in range(len(own))))
        out |= {(n, own[i][0]): (failing[i], failing[i + 1]) for i in range(0, len(own), 2)}
    return out


def _select(df, exprs, to_select):
    """Exact values at ranks inside bounded brackets, in one aggregation."""
    keys = list(to_select)
    bounds: dict[str, list] = {}
    for n, lo, hi, _ in keys:
        bounds.setdefault(n, []).extend([(lo, False)] * (lo != -math.inf) + [(hi, True)] * (hi != math.inf))
    bounds = {n: sorted(set(own)) for n, own in bounds.items()}
    places = []
    for k, (n, lo, hi, _) in enumerate(keys):
        own = bounds[n]
        first = own.index((lo, False)) + 1 if lo != -math.inf else 0
        last = own.index((hi, True)) if hi != math.inf else len(own)
        places += [(list(bounds).index(n), place, k) for place in range(first, last + 1)]
    chosen = sorted({c * _PLACES + place for c, place, _ in places})
    brackets = F.broadcast(df.sparkSession.createDataFrame(places, "c int, place int, k int"))
    counted = _placed(df, exprs, bounds).where((F.col("c") * _PLACES + F.col("place")).isin(chosen)).groupBy("c", "place", "v").count().join(brackets, ["c", "place"])
    w = Window.partitionBy("k").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counted.withColumn("cum_end", F.sum("count").over(w))
    wanted = []
    for k, key in enumerate(keys):
        below = key[3]
        for r in to_select[key]:
            wanted.append((k, r - below, r))
    spark = df.sparkSession
    want = spark.createDataFrame(wanted, "k int, local_rank long, rank long")
    hit = (cum.join(F.broadcast(want), "k")
              .where((F.col("cum_end") - F.col("count") <= F.col("local_rank"))
                     & (F.col("local_rank") < F.col("cum_end")))
              .select("k", "rank", "v"))
    out = {}
    for row in hit.collect():
        n = keys[row["k"]][0]
        out[(n, int(row["rank"]))] = float(row["v"])
    return out


def linear_ranks(n: int, p: float) -> tuple[int, int, float]:
    """Neighbour ranks and weight for the interpolated quantile at ``p``."""
    h = (n - 1) * p
    lo = math.floor(h)
    return lo, math.ceil(h), h - lo


def lower_rank(n: int, p: float) -> int:
    """Rank of the smallest value with at least ``p * n`` values at or below it."""
    return max(math.ceil(p * n) - 1, 0)


def exact_quantiles(df: DataFrame, exprs: dict[str, Column], probs: Sequence[float], *,
                    method: str = "linear", accuracy: int = DEFAULT_ACCURACY,
                    exact_limit: int = DEFAULT_EXACT_LIMIT,
                    counts: dict[str, int] | None = None) -> dict[str, list[float | None]]:
    """Exact quantiles of each expression at each probability.

    ``method="linear"`` interpolates between the neighbouring ranks of
    ``(n - 1) * p`` (NumPy's default); ``method="lower"`` returns the smallest
    observed value with at least ``p * n`` values at or below it. An
    expression with no values gives ``None``.
    """
    if method not in ("linear", "lower"):
        raise ValueError(f"unknown quantile method: {method!r}")
    for p in probs:
        if not 0.0 <= p <= 1.0:
            raise ValueError(f"probability outside [0, 1]: {p}")
    counts = counts if counts is not None else count_values(df, exprs)
    ranks: dict[str, list[int]] = {}
    for n, c in counts.items():
        if c == 0:
            continue
        rs = []
        for p in probs:
            if method == "linear":
                lo, hi, _ = linear_ranks(c, p)
                rs += [lo, hi]
            else:
                rs.append(lower_rank(c, p))
        ranks[n] = rs
    values = values_at_ranks(df, {n: exprs[n] for n in ranks}, ranks, counts,
                             accuracy=accuracy, exact_limit=exact_limit)
    out: dict[str, list[float | None]] = {}
    for n in exprs:
        c = counts[n]
        if c == 0:
            out[n] = [None for _ in probs]
            continue
        row = []
        for p in probs:
            if method == "linear":
                lo, hi, frac = linear_ranks(c, p)
                a, b = values[(n, lo)], values[(n, hi)]
                row.append(a if lo == hi else a + (b - a) * frac)
            else:
                row.append(values[(n, lower_rank(c, p))])
        out[n] = row
    return out


def approx_quantiles(df: DataFrame, exprs: dict[str, Column], probs: Sequence[float], *,
                     accuracy: int = DEFAULT_ACCURACY) -> dict[str, list[float | None]]:
    """Quantiles from ``percentile_approx``: each is an observed value whose
    rank is within ``n / accuracy`` of the target, in one pass."""
    if not exprs:
        return {}
    names = list(exprs)
    row = df.agg(*[F.percentile_approx(exprs[n], list(probs), accuracy).alias(f"q{i}")
                   for i, n in enumerate(names)]).first()
    out = {}
    for i, n in enumerate(names):
        vals = row[f"q{i}"]
        out[n] = [None if v is None else float(v) for v in vals] if vals is not None else [None] * len(probs)
    return out
