"""Exact quantiles without gathering the data in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which a global quantile over billions of rows cannot
afford. Here the k-th smallest value is found by narrowing: each pass is one
distributed aggregate that counts values per equal-width bucket of the
current range (at most ``buckets`` rows come back), the bucket holding rank k
becomes the next range, and once the ranges hold few enough values
(``collect_cap``) those values are fetched and indexed. Ranges are the exact
min and max of a bucket's values, so the answer is exact. All requested ranks
are narrowed together, one scan per level.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _ranks(n: int, probs):
    out = []
    for p in probs:
        pos = p * (n - 1)
        lo = int(math.floor(pos))
        hi = min(lo + 1, n - 1)
        out.append((lo, hi, pos - lo))
    return out


def exact_quantiles(
    values: DataFrame,
    column: str,
    probs,
    buckets: int = 4096,
    collect_cap: int = 100_000,
    stats=None,
):
    """Quantiles with linear interpolation at position ``p * (n - 1)``.

    ``values`` must hold only non-NULL, non-NaN values in ``column``.
    Returns a list of floats (None for every probability when empty).
    """
    x = F.col(column)
    if stats is None:
        stats = values.agg(F.count(x).alias("n"), F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    n, vmin, vmax = stats["n"], stats["lo"], stats["hi"]
    if not n:
        return [None for _ in probs]
    plan = _ranks(n, probs)
    wanted = sorted({k for lo, hi, _ in plan for k in (lo, hi)})
    found = {}
    # Each pending rank is tracked as (range lo, range hi, values below the range, values inside).
    pending = {k: (vmin, vmax, 0, n) for k in wanted}
    while pending:
        for k, (lo, hi, below, cnt) in list(pending.items()):
            if lo == hi:
                found[k] = lo
                del pending[k]
        if not pending:
            break
        ranges = sorted({(lo, hi, below, cnt) for lo, hi, below, cnt in pending.values()})
        if sum(r[3] for r in ranges) <= collect_cap:
            cond = None
            for lo, hi, _, _ in ranges:
                c = x.between(F.lit(lo), F.lit(hi))
                cond = c if cond is None else (cond | c)
            got = sorted(r[0] for r in values.filter(cond).select(x).collect())
            for k, (lo, hi, below, _) in pending.items():
                inside = [v for v in got if lo <= v <= hi]
                found[k] = inside[k - below]
            break
        idx = F.lit(None).cast("int")
        sub = F.lit(None).cast("int")
        for i, (lo, hi, _, _) in enumerate(ranges):
            if lo == hi:
                continue
            w = (hi - lo) / buckets
            inside = x.between(F.lit(lo), F.lit(hi))
            idx = F.when(inside, F.lit(i)).otherwise(idx)
            b = F.least(F.floor((x - F.lit(lo)) / F.lit(w)).cast("int"), F.lit(buckets - 1))
            sub = F.when(inside, b).otherwise(sub)
        hist = (
            values.select(idx.alias("i"), sub.alias("b"), x.alias("x"))
            .filter(F.col("i").isNotNull())
            .groupBy("i", "b")
            .agg(F.count("x").alias("c"), F.min("x").alias("lo"), F.max("x").alias("hi"))
            .collect()
        )
        by_range = {}
        for r in hist:
            by_range.setdefault(r["i"], []).append((r["b"], r["c"], r["lo"], r["hi"]))
        for k, state in list(pending.items()):
            i = ranges.index(state)
            lo, hi, below, _ = state
            acc = below
            for _, c, blo, bhi in sorted(by_range.get(i, [])):
                if k < acc + c:
                    pending[k] = (blo, bhi, acc, c)
                    break
                acc += c
    out = []
    for lo, hi, frac in plan:
        a, b = found[lo], found[hi]
        out.append(a + (b - a) * frac if frac else a)
    return out
